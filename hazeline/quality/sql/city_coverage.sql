SELECT c.city_id, utc_day, count(record_id) AS readings,
       (count(DISTINCT hour(ts)) FILTER (pm25 >= 0))::INT AS hours_covered, hours_covered >= 18 AS complete,
       max(max(ts)) OVER (PARTITION BY c.city_id ORDER BY utc_day) AS last_seen
FROM dim_city c
CROSS JOIN (SELECT DISTINCT ts::DATE AS utc_day FROM fact_air_quality)
LEFT JOIN fact_air_quality f ON f.city_id = c.city_id AND ts::DATE = utc_day
GROUP BY c.city_id, utc_day
