WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY city_id ORDER BY ts) + INTERVAL 90 MINUTE AS opens
    FROM fact_alerts
    WHERE city_id IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city_id ORDER BY ts) AS incident FROM marked)
SELECT city_id, min(ts) AS started, max(ts) AS ended, count(*) AS alerts,
       count(*) FILTER (alert_level = 'CRITICAL') AS critical_alerts, count(DISTINCT pollutant)::INT AS pollutants
FROM numbered
GROUP BY city_id, incident
