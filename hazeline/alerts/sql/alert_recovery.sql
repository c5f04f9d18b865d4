SELECT alert_id, a.city_id, a.pollutant, a.ts, min(v.ts) AS recovered_at,
       (epoch_us(min(v.ts)) - epoch_us(a.ts)) / 1e6 AS recovery_seconds, min(v.ts) IS NULL AS still_active
FROM fact_alerts a
LEFT JOIN ${measure_values} v
  ON v.city_id = a.city_id AND v.pollutant = a.pollutant AND v.ts > a.ts AND value >= 0 AND value <= threshold
WHERE a.city_id IS NOT NULL AND threshold IS NOT NULL AND a.pollutant IN ('pm25', 'pm10', 'no2', 'aqi')
GROUP BY alert_id, a.city_id, a.pollutant, a.ts
