WITH hours AS (
    SELECT city_id, date_trunc('hour', ts) AS hour_start, avg(value) AS o3
    FROM ${usable_values}
    WHERE pollutant = 'o3'
    GROUP BY ALL),
spans AS (
    SELECT city_id, hour_start + to_hours(ahead) AS last_hour, avg(o3) AS o3
    FROM hours, range(8) steps(ahead)
    GROUP BY ALL
    HAVING count(*) >= 6)
SELECT city_id, last_hour::DATE AS utc_day, count(*)::INT AS valid_spans, max(o3) AS max_8h_o3
FROM spans
GROUP BY ALL
