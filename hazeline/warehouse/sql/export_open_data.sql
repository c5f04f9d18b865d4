SELECT record_id, city_id, city_name, country, latitude, longitude, ts, pm25, pm10, co, no2, o3, so2, aqi
FROM fact_air_quality JOIN dim_city USING (city_id)
