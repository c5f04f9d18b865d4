SELECT msg_offset, city_id, ts, aqi, pm25
FROM ${accepted_readings}
WHERE broker_ts::DATE > (SELECT min(broker_ts)::DATE FROM reading_messages)
