WITH levels AS (
    SELECT country, city_id, ((sum(pm25 * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100)::DECIMAL(8,2) AS level
    FROM ${usable_pm25} JOIN dim_city USING (city_id)
    GROUP BY ALL)
SELECT a.country, count(DISTINCT a.city_id) AS cities, avg(a.level) AS mean_level,
       avg(abs(a.level - b.level)) / nullif(2 * avg(a.level), 0) AS gini,
       first(a.city_id ORDER BY a.level, a.city_id) AS best_city_id, min(a.level) AS best_level,
       first(a.city_id ORDER BY a.level DESC, a.city_id) AS worst_city_id, max(a.level) AS worst_level
FROM levels a JOIN levels b ON a.country IS NOT DISTINCT FROM b.country
GROUP BY ALL
