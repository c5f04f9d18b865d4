WITH written AS (
    SELECT 'fact_air_quality' AS table_name, count(*) AS stored_rows, count(DISTINCT city_id) AS cities,
           max(ts) AS newest_ts
    FROM ${accepted_readings}
    UNION ALL
    SELECT 'fact_alerts', count(*), count(DISTINCT city_id), max(ts) FROM ${raised_alerts})
SELECT unnest(['primary', 'mirror']) AS target, table_name, 'ok' AS status, stored_rows, cities, newest_ts FROM written
UNION ALL
SELECT 'broken_mirror', table_name, if(stored_rows > 0, 'failed', 'ok'), 0, 0, NULL FROM written
