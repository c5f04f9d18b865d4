-- The limit of each measure that alerts.
SELECT * FROM (VALUES ('pm25', 35), ('pm10', 50), ('no2', 100), ('aqi', 4)) limits(pollutant, limit_value)
