WITH both_sides AS (
    SELECT city_id, ts, pollutant, value AS measured_value, false AS logged FROM ${measure_values}
    UNION ALL
    SELECT city_id, ts, pollutant, measured_value, true FROM fact_alerts)
SELECT city_id, ts, pollutant, measured_value,
       count(*) FILTER (NOT logged) AS expected, count(*) FILTER (logged) AS stored,
       if(stored < expected, 'missing', 'surplus') AS finding
FROM both_sides JOIN ${alert_limits} USING (pollutant)
WHERE city_id IS NOT NULL AND measured_value > limit_value
GROUP BY city_id, ts, pollutant, measured_value
HAVING expected != stored
