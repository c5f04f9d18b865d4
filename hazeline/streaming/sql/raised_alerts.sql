-- The alerts that the accepted messages raise.
WITH tested AS (
    SELECT msg_offset, city_id, ts,
           unnest(['pm25', 'pm10', 'no2', 'aqi']) AS rule_name, unnest([pm25, pm10, no2, aqi]) AS value
    FROM ${screened_messages}
    WHERE reasons IS NULL)
SELECT msg_offset, rule_name, city_id, ts,
       CASE WHEN city_id >= 0 THEN rule_name END AS pollutant,
       CASE WHEN city_id >= 0 THEN limit_value::DECIMAL(8,2) END AS threshold,
       TRY_CAST(value::VARCHAR AS DECIMAL(8,2)) AS measured_value,
       if(if(rule_name = 'aqi', value = 5, value > 2 * limit_value), 'CRITICAL', 'WARNING') AS alert_level
FROM tested JOIN ${alert_limits} l ON l.pollutant = rule_name AND value > limit_value
