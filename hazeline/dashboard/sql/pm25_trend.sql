SELECT record_id, row_number() OVER (ORDER BY ts, record_id) AS seq, city_id, city_name, ts, pm25,
       35::DECIMAL(8,2) AS threshold
FROM fact_air_quality JOIN dim_city USING (city_id)
