-- The accepted messages as they are stored.
SELECT msg_offset, broker_ts, city_id, ts,
       pm25::VARCHAR::DECIMAL(8,2) AS pm25,
       pm10::VARCHAR::DECIMAL(8,2) AS pm10,
       co::VARCHAR::DECIMAL(8,2) AS co,
       no2::VARCHAR::DECIMAL(8,2) AS no2,
       o3::VARCHAR::DECIMAL(8,2) AS o3,
       so2::VARCHAR::DECIMAL(8,2) AS so2,
       aqi
FROM ${screened_messages}
WHERE reasons IS NULL
