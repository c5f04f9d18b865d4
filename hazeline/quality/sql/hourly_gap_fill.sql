WITH hours AS (
    SELECT *, lead(pm25) OVER w AS next_pm25, date_diff('hour', hour_start, lead(hour_start) OVER w) AS span
    FROM ${hourly_pm25}
    WINDOW w AS (PARTITION BY city_id ORDER BY hour_start))
SELECT city_id, hour_start, readings, pm25, false AS filled FROM hours
UNION ALL
SELECT city_id, hour_start + to_hours(step), 0, pm25 + (next_pm25 - pm25) * step / span, true
FROM hours JOIN range(1, 7) steps(step) ON step < span AND span <= 7
