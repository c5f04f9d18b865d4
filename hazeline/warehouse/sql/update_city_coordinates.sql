WITH corrections AS (
    SELECT city_name, country, latitude::VARCHAR::DECIMAL(9,6) AS lat, longitude::VARCHAR::DECIMAL(9,6) AS lon
    FROM city_roster
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY city_name, country ORDER BY line_id DESC) = 1)
SELECT city_id, c.city_name, c.country, coalesce(lat, latitude) AS latitude, coalesce(lon, longitude) AS longitude,
       lat IS NOT NULL AND (lat IS DISTINCT FROM c.latitude OR lon IS DISTINCT FROM c.longitude) AS moved
FROM dim_city c LEFT JOIN corrections r ON r.city_name = c.city_name AND r.country IS NOT DISTINCT FROM c.country
