SELECT min(record_id) AS record_id, city_id, ts, pm25, pm10, co, no2, o3, so2, aqi, count(*) AS copies
FROM fact_air_quality
GROUP BY ALL
