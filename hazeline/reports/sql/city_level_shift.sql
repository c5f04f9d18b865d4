WITH splits AS (
    SELECT city_id, (count(*) OVER city)::INT AS days_measured, utc_day AS shift_day,
           avg(level) OVER earlier AS mean_before, avg(level) OVER later AS mean_after,
           count(*) OVER earlier AS days_before, count(*) OVER later AS days_after,
           days_before * var_pop(level) OVER earlier + days_after * var_pop(level) OVER later AS remaining,
           days_measured * var_pop(level) OVER city AS overall
    FROM ${daily_pm25_levels}
    WINDOW city AS (PARTITION BY city_id),
           earlier AS (PARTITION BY city_id ORDER BY utc_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY city_id ORDER BY utc_day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT city_id, days_measured, shift_day, mean_before, mean_after,
       CASE WHEN overall > 1e-9 THEN 1 - remaining / overall END AS explained
FROM splits
WHERE days_measured >= 10 AND days_before >= 3 AND days_after >= 3
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY round(remaining, 8), shift_day) = 1
