WITH marked AS (
    SELECT *, lag(value) OVER w <= limit_value OR ts > lag(ts) OVER w + INTERVAL 2 HOUR AS opens
    FROM ${usable_values} JOIN ${alert_limits} USING (pollutant)
    WHERE record_id IN (SELECT record_id FROM ${current_versions})
    WINDOW w AS (PARTITION BY city_id, pollutant ORDER BY ts)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city_id, pollutant ORDER BY ts) AS episode FROM marked)
SELECT city_id, pollutant, min(ts) AS started, max(ts) AS ended, count(*) AS readings, max(value) AS peak_value,
       first(ts ORDER BY value DESC, ts) AS peak_ts,
       if(max(value) > 2 * limit_value, 'CRITICAL', 'WARNING') AS worst_level
FROM numbered
WHERE value > limit_value
GROUP BY city_id, pollutant, limit_value, episode
