-- The readings with a city and a PM2.5 value that is neither null nor negative.
SELECT record_id, city_id, ts, pm25
FROM fact_air_quality
WHERE city_id IS NOT NULL AND pm25 >= 0
