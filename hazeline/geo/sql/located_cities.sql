-- The cities whose coordinates lie on the globe.
SELECT city_id, latitude, longitude FROM dim_city WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
