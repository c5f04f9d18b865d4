SELECT *, row_number() OVER (PARTITION BY metric ORDER BY metric_value DESC NULLS LAST, city_id) AS place
FROM (SELECT unnest(['pm25', 'aqi']) AS metric, city_id, city_name,
             unnest([pm25, aqi])::DECIMAL(12,2) AS metric_value, unnest([35, 4])::DECIMAL(8,2) AS threshold
      FROM ${city_cards})
