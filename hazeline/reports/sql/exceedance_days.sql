WITH days AS (
    SELECT city_id, pollutant, ts::DATE AS utc_day, sum(value) > sum(limit_value) AS exceeded
    FROM ${usable_values} JOIN ${alert_limits} USING (pollutant)
    GROUP BY ALL),
streaks AS (
    SELECT *, utc_day - row_number() OVER (PARTITION BY city_id, pollutant, exceeded ORDER BY utc_day)::INT AS streak
    FROM days),
sized AS (SELECT *, count(*) FILTER (exceeded) OVER (PARTITION BY city_id, pollutant, streak) AS length FROM streaks)
SELECT city_id, pollutant, count(*)::INT AS days_measured, (count(*) FILTER (exceeded))::INT AS days_over,
       max(length)::INT AS longest_streak,
       first(utc_day ORDER BY length DESC, utc_day) FILTER (exceeded) AS streak_start
FROM sized
GROUP BY ALL
