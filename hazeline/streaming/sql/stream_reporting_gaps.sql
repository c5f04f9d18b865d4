WITH steps AS (
    SELECT city_id, ts AS last_seen, lead(ts) OVER (PARTITION BY city_id ORDER BY ts) AS resumed_at,
           (epoch_us(coalesce(resumed_at, max(ts) OVER ())) - epoch_us(ts)) / 1e6 AS silent_seconds
    FROM ${current_versions})
SELECT * FROM steps WHERE silent_seconds > 7200
