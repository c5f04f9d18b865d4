WITH stored AS (SELECT city_id, ts, struct_pack(pm25, pm10, co, no2, o3, so2, aqi) AS before FROM ${current_versions}),
changes AS (
    SELECT city_id, ts, arg_max(struct_pack(pm25, pm10, co, no2, o3, so2, aqi), msg_offset) AS after
    FROM ${accepted_readings}
    WHERE city_id IS NOT NULL
    GROUP BY ALL)
SELECT city_id, ts, unnest(coalesce(after, before)),
       CASE WHEN after IS NULL THEN 'untouched' WHEN before IS NULL THEN 'inserted'
            WHEN after IS DISTINCT FROM before THEN 'updated' ELSE 'resent' END AS outcome
FROM stored FULL JOIN changes USING (city_id, ts)
