WITH refused AS (SELECT * FROM ${screened_messages} WHERE reasons IS NOT NULL),
registered AS (
    SELECT city_id, city_name AS name
    FROM refused
    WHERE reasons = 'unknown_city' AND city_id > 0 AND length(city_name) BETWEEN 1 AND 100
    GROUP BY city_id, city_name
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, min(msg_offset)) = 1),
judged AS (
    SELECT *, nullif(array_to_string(
        [reason FOR reason IN string_split(reasons, ',') IF reason <> 'unknown_city' OR name IS NULL],
        ','), '') AS still
    FROM refused LEFT JOIN registered USING (city_id))
SELECT msg_offset, city_id, still IS NULL AS recovered, still AS reasons,
       CASE WHEN still IS NULL THEN name END AS city_name,
       CASE WHEN still IS NULL THEN ts END AS ts,
       CASE WHEN still IS NULL THEN TRY_CAST(pm25::VARCHAR AS DECIMAL(8,2)) END AS pm25,
       len([broken FOR broken IN [pm25 > 35, pm10 > 50, no2 > 100, aqi > 4] IF broken AND still IS NULL])::INT AS alerts
FROM judged
