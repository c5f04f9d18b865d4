WITH holds AS (
    SELECT city_id, aqi, ts, date_trunc('day', ts) + INTERVAL 1 DAY AS midnight,
           least(lead(ts, 1, ts) OVER (PARTITION BY city_id ORDER BY ts), ts + INTERVAL 2 HOUR) AS until
    FROM ${current_versions}),
parts AS (
    SELECT city_id, aqi, ts AS since, least(until, midnight) AS until FROM holds
    UNION ALL
    SELECT city_id, aqi, midnight, until FROM holds)
SELECT city_id, since::DATE AS utc_day,
       CASE WHEN aqi BETWEEN 1 AND 5 THEN ['Good', 'Fair', 'Moderate', 'Poor', 'Very Poor'][aqi]
            ELSE 'Unknown' END AS aqi_label,
       sum(epoch_us(until) - epoch_us(since)) / 1e6 AS held_seconds,
       held_seconds / sum(held_seconds) OVER (PARTITION BY city_id, utc_day) AS day_share
FROM parts
WHERE until > since
GROUP BY city_id, utc_day, aqi_label
