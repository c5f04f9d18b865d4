SELECT count(*) AS shown, count(*) FILTER (alert_level = 'CRITICAL') AS critical, count(*) = 0 AS all_clear
FROM ${recent_alerts}
