SELECT rule_id, record_id, rule_set, city_id, ts, pollutant, threshold, value AS measured_value,
       if(if(pollutant = 'aqi', value = 5, value > 2 * threshold), 'CRITICAL', 'WARNING') AS alert_level
FROM ${measure_values} JOIN alert_rules USING (pollutant)
WHERE isfinite(threshold) AND value > threshold
