-- Each city's newest usable PM2.5 value.
SELECT city_id, ts, pm25
FROM ${usable_pm25}
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY ts DESC, record_id DESC) = 1
