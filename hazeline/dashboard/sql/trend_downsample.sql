SELECT record_id, city_id, city_name, time_bucket(INTERVAL 6 HOUR, ts) AS bucket_start, ts, pm25,
       row_number() OVER (bucket ORDER BY ts, record_id) = 1 AS is_first,
       row_number() OVER (bucket ORDER BY ts DESC, record_id DESC) = 1 AS is_last,
       row_number() OVER (bucket ORDER BY pm25, ts, record_id) = 1 AS is_low,
       row_number() OVER (bucket ORDER BY pm25 DESC, ts, record_id) = 1 AS is_high
FROM fact_air_quality JOIN dim_city USING (city_id)
WHERE pm25 IS NOT NULL
WINDOW bucket AS (PARTITION BY city_id, time_bucket(INTERVAL 6 HOUR, ts))
QUALIFY is_first OR is_last OR is_low OR is_high
