-- Each decoded message with the reasons for refusing it, null if there are none.
SELECT *,
       CASE WHEN malformed THEN 'malformed' ELSE nullif(concat_ws(',',
           CASE WHEN ts IS NULL THEN 'bad_time' END,
           CASE WHEN city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM dim_city) THEN 'unknown_city' END,
           CASE WHEN greatest(abs(pm25), abs(pm10), abs(co), abs(no2), abs(o3), abs(so2)) >= 999999.995
                THEN 'overflow' END), '') END AS reasons
FROM ${decoded_messages}
