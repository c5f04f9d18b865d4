SELECT d.city_id, row_number() OVER (PARTITION BY d.city_id ORDER BY distance_km, neighbour_id)::INT AS place,
       neighbour_id, distance_km, pm25 AS neighbour_pm25
FROM ${city_distances} d JOIN ${newest_pm25} n ON n.city_id = neighbour_id
WHERE ts >= (SELECT max(ts) FROM fact_air_quality) - INTERVAL 24 HOUR
QUALIFY place <= 3
