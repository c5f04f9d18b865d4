-- Mean PM2.5 per city and hour.
SELECT city_id, date_trunc('hour', ts) AS hour_start, count(*) AS readings, avg(pm25) AS pm25
FROM ${usable_pm25}
GROUP BY ALL
