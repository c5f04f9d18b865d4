WITH levels AS ${daily_pm25_levels}
SELECT a.city_id, a.utc_day, a.level AS pm25_level, count(*) AS neighbours,
       (median((b.level * 100)::BIGINT) / 100)::DECIMAL(9,3) AS neighbour_median
FROM levels a
JOIN ${city_distances} d ON d.city_id = a.city_id AND distance_km <= 25
JOIN levels b ON b.city_id = neighbour_id AND b.utc_day = a.utc_day
GROUP BY ALL
HAVING neighbours >= 2 AND pm25_level > 1.5 * neighbour_median
