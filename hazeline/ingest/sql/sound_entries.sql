-- The sound list entries of all polls, with their place in the list.
WITH entries AS (
    SELECT *, unnest(doc -> '$.list[*]') AS entry, generate_subscripts(doc -> '$.list[*]', 1) AS place
    FROM ${parsed_polls})
SELECT poll_id, city_id, city_name, polled_at, http_status, place,
       to_timestamp((entry ->> 'dt')::BIGINT) AS ts,
       CASE WHEN json_type(entry, '$.main.aqi') LIKE '%INT' THEN TRY_CAST(entry ->> '$.main.aqi' AS INT) END AS aqi,
       TRY_CAST((entry -> '$.components.pm2_5')::VARCHAR AS DOUBLE) AS pm25,
       TRY_CAST((entry -> '$.components.pm10')::VARCHAR AS DOUBLE) AS pm10,
       TRY_CAST((entry -> '$.components.co')::VARCHAR AS DOUBLE) AS co,
       TRY_CAST((entry -> '$.components.no2')::VARCHAR AS DOUBLE) AS no2,
       TRY_CAST((entry -> '$.components.o3')::VARCHAR AS DOUBLE) AS o3,
       TRY_CAST((entry -> '$.components.so2')::VARCHAR AS DOUBLE) AS so2
FROM entries
WHERE json_type(entry, '$.dt') LIKE '%INT'
  AND TRY_CAST(entry ->> 'dt' AS BIGINT) BETWEEN -62135596800 AND 253402300799
  AND json_exists(entry, '$.main.aqi')
  AND json_type(entry, '$.components') = 'OBJECT'
