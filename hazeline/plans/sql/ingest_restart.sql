WITH alerts AS (
    SELECT msg_offset, count(*) AS raised, count(*) FILTER (alert_level = 'CRITICAL') AS critical
    FROM ${raised_alerts}
    GROUP BY ALL)
SELECT city_id, ts::DATE AS utc_day, count(*) AS facts, coalesce(sum(raised), 0)::BIGINT AS alerts,
       coalesce(sum(critical), 0)::BIGINT AS critical_alerts, sum(pm25)::DECIMAL(18,2) AS pm25_sum
FROM ${accepted_readings} LEFT JOIN alerts USING (msg_offset)
GROUP BY ALL
