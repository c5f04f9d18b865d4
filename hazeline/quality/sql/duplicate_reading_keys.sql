SELECT city_id, ts, count(*) AS copies, count(DISTINCT (pm25, pm10, co, no2, o3, so2, aqi)) AS versions,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM fact_air_quality
WHERE city_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
