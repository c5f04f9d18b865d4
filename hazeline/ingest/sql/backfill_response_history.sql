SELECT city_id, ts, poll_id, aqi, pm25, pm10, co, no2, o3, so2,
       count(*) OVER (PARTITION BY city_id, ts) AS entries
FROM ${sound_entries}
WHERE http_status < 400 AND city_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_id, ts ORDER BY polled_at DESC, poll_id DESC, place) = 1
