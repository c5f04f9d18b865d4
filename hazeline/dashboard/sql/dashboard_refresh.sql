WITH stores(store) AS (VALUES ('primary'), ('mirror')),
panels(panel) AS (
    VALUES ('cards'), ('compare_pm25'), ('compare_aqi'), ('trend'), ('recent_readings'), ('recent_alerts')),
readings AS (
    SELECT *, row_number() OVER (PARTITION BY store, city_id ORDER BY ts DESC, record_id DESC) AS in_city,
           row_number() OVER (PARTITION BY store ORDER BY ts DESC, record_id DESC) AS overall
    FROM (SELECT 'primary' AS store, * FROM fact_air_quality UNION ALL SELECT 'mirror', * FROM mirror_air_quality)
    JOIN dim_city USING (city_id)),
alerts AS (SELECT * FROM fact_alerts JOIN dim_city USING (city_id) ORDER BY ts DESC, alert_id DESC LIMIT 20),
drawn AS (
    SELECT store, panel, city_id, ts, if(panel = 'compare_aqi', aqi, pm25) AS value
    FROM readings, panels
    WHERE CASE panel WHEN 'trend' THEN true WHEN 'recent_readings' THEN overall <= 50
                     WHEN 'recent_alerts' THEN false ELSE in_city = 1 END
    UNION ALL
    SELECT store, 'recent_alerts', city_id, ts, measured_value FROM alerts, stores)
SELECT store, panel, count(ts) AS shown, count(DISTINCT city_id) AS cities, min(ts) AS oldest_ts, max(ts) AS newest_ts,
       sum(value)::DECIMAL(22,2) AS value_sum, CASE WHEN panel = 'recent_alerts' THEN count(ts) = 0 END AS all_clear
FROM stores CROSS JOIN panels LEFT JOIN drawn USING (store, panel)
GROUP BY store, panel
