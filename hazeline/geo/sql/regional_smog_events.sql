WITH RECURSIVE smog AS MATERIALIZED (
    SELECT city_id, ts::DATE AS utc_day, row_number() OVER (ORDER BY utc_day, city_id) AS node
    FROM ${usable_pm25} JOIN dim_city USING (city_id)
    GROUP BY city_id, utc_day
    HAVING sum(pm25) > 35 * count(*)),
links AS MATERIALIZED (
    SELECT a.node, b.node AS other
    FROM smog a JOIN smog b ON a.city_id = b.city_id AND abs(a.utc_day - b.utc_day) = 1
    UNION ALL
    SELECT a.node, b.node
    FROM smog a
    JOIN ${city_distances} d ON d.city_id = a.city_id AND distance_km <= 25
    JOIN smog b ON b.city_id = neighbour_id AND b.utc_day = a.utc_day),
reached AS (
    SELECT node AS origin, node FROM smog WHERE node NOT IN (SELECT node FROM links WHERE other < node)
    UNION
    SELECT origin, other FROM reached JOIN links USING (node))
SELECT city_id, utc_day, min(utc_day) OVER w AS event_start, arg_min(city_id, node) OVER w AS event_city_id,
       max(utc_day) OVER w AS event_end, count(DISTINCT city_id) OVER w AS event_cities, count(*) OVER w AS event_size
FROM smog JOIN (SELECT node, min(origin) AS origin FROM reached GROUP BY ALL) USING (node)
WINDOW w AS (PARTITION BY origin)
