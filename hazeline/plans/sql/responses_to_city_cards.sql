WITH stored AS (
    SELECT city_id, ts, aqi, pm25, false AS is_new, record_id AS id, 0 AS raised FROM fact_air_quality
    UNION ALL
    SELECT city_id, ts_text::TIMESTAMPTZ, aqi, pm25::VARCHAR::DECIMAL(8,2), true, poll_id,
           len(list_filter([pm25 > 35, pm10 > 50, no2 > 100, aqi > 4], lambda broken: broken))
    FROM ${good_polls}
    WHERE greatest(abs(pm25), abs(pm10), abs(co), abs(no2), abs(o3), abs(so2), 0) < 999999.995)
SELECT city_id, city_name, ts, aqi,
       CASE WHEN aqi BETWEEN 1 AND 5 THEN ['Good', 'Fair', 'Moderate', 'Poor', 'Very Poor'][aqi]
            ELSE 'Unknown' END AS aqi_label,
       pm25, count(*) OVER city AS readings, count(*) FILTER (is_new) OVER city AS new_readings,
       (sum(raised) OVER city)::BIGINT AS new_alerts
FROM stored JOIN dim_city USING (city_id)
WINDOW city AS (PARTITION BY city_id)
QUALIFY row_number() OVER (city ORDER BY ts DESC, is_new DESC, id DESC) = 1
