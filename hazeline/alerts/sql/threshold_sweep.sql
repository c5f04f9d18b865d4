WITH grid AS (
    SELECT pollutant, threshold::INT AS threshold
    FROM unnest(['pm25', 'pm10', 'co', 'no2', 'o3', 'so2']) p(pollutant), range(5, 2001, 5) t(threshold))
SELECT g.pollutant, threshold, count(value) AS alerts, count(*) FILTER (value > 2 * threshold) AS critical_alerts,
       count(DISTINCT city_id) AS cities, count(DISTINCT (city_id, utc_day)) FILTER (city_id IS NOT NULL) AS city_days
FROM grid g
LEFT JOIN (SELECT *, ts::DATE AS utc_day FROM ${measure_values}) v ON v.pollutant = g.pollutant AND value > threshold
GROUP BY ALL
