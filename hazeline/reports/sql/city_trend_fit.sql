WITH days AS (
    SELECT city_id, pollutant, ts::DATE AS utc_day, avg(value) AS y,
           utc_day - min(utc_day) OVER (PARTITION BY city_id, pollutant) AS x
    FROM ${usable_values}
    GROUP BY city_id, pollutant, utc_day),
fitted AS (
    SELECT *, regr_slope(y, x) OVER w AS slope_per_day, regr_intercept(y, x) OVER w AS start_level
    FROM days
    WINDOW w AS (PARTITION BY city_id, pollutant))
SELECT city_id, pollutant, count(*)::INT AS days_measured, slope_per_day, start_level,
       sqrt(sum((y - start_level - slope_per_day * x) ** 2) / (count(*) - 2) / regr_sxx(y, x)) AS slope_error,
       CASE WHEN max(y) - min(y) > 1e-9 THEN regr_r2(y, x) END AS r_squared
FROM fitted
GROUP BY ALL
HAVING count(*) >= 7
