-- Each message with its typed fields.
SELECT msg_offset, broker_ts, payload, doc IS NULL AS malformed,
       CASE WHEN json_type(doc, '$.city_id') LIKE '%INT' THEN TRY_CAST(doc ->> 'city_id' AS BIGINT) END AS city_id,
       doc ->> 'city_name' AS city_name,
       CASE WHEN regexp_full_match(doc ->> 'timestamp',
                                   '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
            THEN TRY_CAST(doc ->> 'timestamp' AS TIMESTAMPTZ) END AS ts,
       CASE WHEN json_type(doc, '$.aqi') LIKE '%INT' THEN TRY_CAST(doc ->> 'aqi' AS INT) END AS aqi,
       CASE WHEN json_type(doc, '$.pm25') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> 'pm25')::DOUBLE END AS pm25,
       CASE WHEN json_type(doc, '$.pm10') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> 'pm10')::DOUBLE END AS pm10,
       CASE WHEN json_type(doc, '$.co') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> 'co')::DOUBLE END AS co,
       CASE WHEN json_type(doc, '$.no2') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> 'no2')::DOUBLE END AS no2,
       CASE WHEN json_type(doc, '$.o3') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> 'o3')::DOUBLE END AS o3,
       CASE WHEN json_type(doc, '$.so2') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> 'so2')::DOUBLE END AS so2
FROM ${message_objects}
