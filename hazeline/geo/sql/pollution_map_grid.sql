WITH grid_rows AS (
    SELECT *, lat_tenths / 10 AS lat
    FROM ${located_cities} JOIN ${newest_pm25} USING (city_id)
    JOIN range(-900, 901) r(lat_tenths) ON abs(lat_tenths / 10 - latitude) < 0.25),
distances AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1, sin(radians(abs(latitude - lat)) / 2) ** 2
           + cos(radians(latitude)) * cos(radians(lat))
           * sin(radians(180 - abs(180 - abs(longitude - lon_tenths / 10))) / 2) ** 2))) AS km
    FROM grid_rows, range(-1800, 1800) c(lon_tenths))
SELECT lat_tenths::INT AS lat_tenths, lon_tenths::INT AS lon_tenths, count(*) AS sources,
       sum(pm25 / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS pm25_estimate
FROM distances
WHERE km <= 25
GROUP BY ALL
