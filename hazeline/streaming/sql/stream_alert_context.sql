SELECT alert_id, city_id, ts, pollutant, record_id, pm25, pm10, co, no2, o3, so2, aqi
FROM fact_alerts LEFT JOIN ${current_versions} USING (city_id, ts)
WHERE city_id IS NOT NULL AND alert_level = 'CRITICAL'
