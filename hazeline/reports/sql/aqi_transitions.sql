WITH levels AS (
    SELECT city_id, date_trunc('hour', ts) AS hour_start, last(aqi ORDER BY ts, record_id) AS aqi
    FROM fact_air_quality
    WHERE aqi BETWEEN 1 AND 5
    GROUP BY ALL)
SELECT a.city_id, a.aqi AS from_aqi, b.aqi AS to_aqi, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.city_id, a.aqi) AS probability
FROM levels a JOIN levels b ON a.city_id = b.city_id AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
GROUP BY a.city_id, a.aqi, b.aqi
