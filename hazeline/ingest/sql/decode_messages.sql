SELECT msg_offset, city_id, city_name, ts, aqi, pm25, pm10, co, no2, o3, so2
FROM ${decoded_messages}
