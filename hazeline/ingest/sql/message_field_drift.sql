WITH fields AS (
    SELECT msg_offset, broker_ts, e.key AS field_name, arg_max(e.type, e.id) AS kind
    FROM ${message_objects}, json_each(doc) e
    GROUP BY ALL)
SELECT broker_ts::DATE AS utc_day, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS messages, min(msg_offset) AS first_offset,
       field_name IN ('city_id', 'city_name', 'timestamp', 'aqi', 'pm25', 'pm10', 'co', 'no2', 'o3', 'so2') AS in_schema
FROM fields
GROUP BY ALL
