-- The great-circle distance between any two different cities.
SELECT a.city_id, b.city_id AS neighbour_id,
       round(2 * 6371 * asin(sqrt(least(1, sin(radians(abs(a.latitude - b.latitude)) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * sin(radians(180 - abs(180 - abs(a.longitude - b.longitude))) / 2) ** 2))), 10) AS distance_km
FROM ${located_cities} a JOIN ${located_cities} b ON a.city_id != b.city_id
