-- The reading that is published for each good poll.
SELECT poll_id, city_id, city_name, strftime(ts, '%Y-%m-%dT%H:%M:%S+00:00') AS ts_text,
       aqi, pm25, pm10, co, no2, o3, so2
FROM ${sound_entries}
WHERE place = 1 AND http_status < 400 AND city_name IS NOT NULL
