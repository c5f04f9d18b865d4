WITH league AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, city_id, city_name,
           ((sum(pm25 * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100)::DECIMAL(8,2) AS pm25_mean,
           rank() OVER (PARTITION BY week_start ORDER BY pm25_mean DESC) AS place
    FROM ${usable_pm25} JOIN dim_city USING (city_id)
    GROUP BY week_start, city_id, city_name)
SELECT a.*, b.place AS previous_place, (a.pm25_mean - b.pm25_mean)::DECIMAL(8,2) AS mean_change
FROM league a LEFT JOIN league b ON b.city_id = a.city_id AND b.week_start = a.week_start - 7
