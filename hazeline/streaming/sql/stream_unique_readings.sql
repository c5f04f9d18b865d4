SELECT city_id, ts, msg_offset, pm25, pm10, co, no2, o3, so2, aqi
FROM ${accepted_readings}
WHERE city_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_id, ts ORDER BY msg_offset) = 1
