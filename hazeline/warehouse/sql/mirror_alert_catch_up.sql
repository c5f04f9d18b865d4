WITH held AS (
    SELECT city_id, ts, count(*) FILTER (NOT mirrored) AS p, count(*) FILTER (mirrored) AS m
    FROM (SELECT *, false AS mirrored FROM fact_alerts UNION ALL SELECT *, true FROM mirror_alerts)
    GROUP BY city_id, ts, pollutant, threshold, measured_value, alert_level)
SELECT city_id, ts::DATE AS utc_day, sum(p)::BIGINT AS primary_rows, sum(m)::BIGINT AS mirror_rows,
       sum(greatest(p - m, 0))::BIGINT AS missing_rows, sum(greatest(m - p, 0))::BIGINT AS surplus_rows,
       sum(greatest(p, m))::BIGINT AS mirror_rows_after
FROM held
GROUP BY ALL
