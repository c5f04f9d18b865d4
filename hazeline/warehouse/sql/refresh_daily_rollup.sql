SELECT city_id, ts::DATE AS utc_day, count(*) AS readings, count(*) FILTER (pm25 >= 0) AS pm25_values,
       avg(pm25) FILTER (pm25 >= 0) AS pm25_mean, max(pm25) FILTER (pm25 >= 0) AS pm25_max
FROM (SELECT city_id, ts, pm25 FROM fact_air_quality UNION ALL SELECT city_id, ts, pm25 FROM ${accepted_readings})
WHERE city_id IS NOT NULL
GROUP BY ALL
