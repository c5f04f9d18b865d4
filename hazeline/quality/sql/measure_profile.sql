SELECT ts::DATE AS utc_day, pollutant AS measure, count(*) AS readings, count(*) - count(value) AS null_values,
       count(*) FILTER (value < 0 OR pollutant = 'aqi' AND value NOT BETWEEN 1 AND 5) AS impossible_values,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value
FROM ${measure_values}
GROUP BY ALL
