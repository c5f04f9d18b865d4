-- The hours that get a risk, and whether the limit was broken in the next three.
WITH hours AS (
    SELECT city_id, date_trunc('hour', ts) AS hour_start, max(pm25) AS current_max FROM ${usable_pm25} GROUP BY ALL)
SELECT a.city_id, a.hour_start, a.current_max, max(b.current_max) > 35 AS exceeded
FROM hours a JOIN hours b ON a.city_id = b.city_id AND epoch(b.hour_start) - epoch(a.hour_start) BETWEEN 3600 AND 10800
WHERE a.current_max <= 35 AND a.hour_start::DATE >= ${first_test_day}
GROUP BY ALL
