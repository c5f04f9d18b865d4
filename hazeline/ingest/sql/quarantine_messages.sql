SELECT msg_offset, broker_ts, city_id, reasons, octet_length(payload)::INT AS payload_bytes
FROM ${screened_messages}
WHERE reasons IS NOT NULL
