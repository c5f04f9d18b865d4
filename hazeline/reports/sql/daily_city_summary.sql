SELECT city_id, ts::DATE AS utc_day, pollutant, count(*) AS samples, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value, stddev_samp(value) AS stddev_value,
       first(ts ORDER BY value DESC, ts) AS peak_ts
FROM ${usable_values}
GROUP BY ALL
