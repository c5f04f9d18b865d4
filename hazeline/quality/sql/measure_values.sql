-- One row per stored reading and measure.
SELECT record_id, city_id, ts,
       unnest(['pm25', 'pm10', 'co', 'no2', 'o3', 'so2', 'aqi']) AS pollutant,
       unnest([pm25, pm10, co, no2, o3, so2, aqi])::DECIMAL(12,2) AS value
FROM fact_air_quality
