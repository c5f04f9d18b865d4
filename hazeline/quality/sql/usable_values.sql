-- One row per reading with a city and pollutant whose value is neither null nor negative.
SELECT * REPLACE (value::DECIMAL(8,2) AS value)
FROM ${measure_values}
WHERE city_id IS NOT NULL AND pollutant != 'aqi' AND value >= 0
