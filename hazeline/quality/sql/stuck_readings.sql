WITH marked AS (
    SELECT *, [pm25, pm10, co, no2, o3, so2] AS mix,
           mix IS DISTINCT FROM lag(mix) OVER (PARTITION BY city_id ORDER BY ts) AS opens
    FROM ${current_versions}),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY city_id ORDER BY ts) AS run FROM marked)
SELECT city_id, min(ts) AS started, max(ts) AS ended, count(*) AS readings, min(pm25) AS pm25
FROM numbered
WHERE list_count(mix) > 0
GROUP BY city_id, run
HAVING count(*) >= 4
