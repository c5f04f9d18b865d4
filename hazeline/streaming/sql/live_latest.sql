SELECT city_id, city_name, msg_offset, ts, aqi, pm25, pm10, no2
FROM ${accepted_readings} JOIN dim_city USING (city_id)
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY ts DESC, msg_offset DESC) = 1
