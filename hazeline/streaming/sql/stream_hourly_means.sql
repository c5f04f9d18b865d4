SELECT city_id, date_trunc('hour', ts) AS hour_start, count(*) AS readings,
       avg(pm25) FILTER (pm25 >= 0) AS pm25_mean, avg(pm10) FILTER (pm10 >= 0) AS pm10_mean,
       avg(no2) FILTER (no2 >= 0) AS no2_mean, max(aqi) AS max_aqi
FROM ${accepted_readings}
WHERE city_id IS NOT NULL AND broker_ts <= ts + INTERVAL 1 HOUR
GROUP BY ALL
