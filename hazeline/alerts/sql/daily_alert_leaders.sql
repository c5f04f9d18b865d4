WITH hours AS (
    SELECT ts::DATE AS utc_day, city_id, country, city_name, count(DISTINCT hour(ts))::INT AS alert_hours,
           (count(DISTINCT hour(ts)) FILTER (alert_level = 'CRITICAL'))::INT AS critical_hours
    FROM fact_alerts JOIN dim_city USING (city_id)
    GROUP BY ALL)
SELECT utc_day, city_id, country,
       row_number() OVER (PARTITION BY utc_day, country
                          ORDER BY critical_hours DESC, alert_hours DESC, city_id)::INT AS place,
       city_name, critical_hours, alert_hours
FROM hours
QUALIFY place <= 3
