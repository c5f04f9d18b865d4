WITH events AS (
    SELECT *, date_trunc('month', ts)::DATE AS month_start
    FROM (SELECT * FROM fact_air_quality UNION ALL BY NAME SELECT * FROM fact_alerts) JOIN dim_city USING (city_id))
SELECT month_start, CASE grouping(country, city_id) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'world' END AS grain,
       country, city_id, count(DISTINCT city_id) FILTER (record_id IS NOT NULL) AS cities,
       count(record_id) AS readings, count(alert_id) AS alerts, avg(pm25) FILTER (pm25 >= 0) AS pm25_mean
FROM events
GROUP BY month_start, ROLLUP (country, city_id)
