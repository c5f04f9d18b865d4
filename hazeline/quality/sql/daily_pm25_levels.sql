-- Mean PM2.5 per city and day, rounded half up to two places.
SELECT city_id, ts::DATE AS utc_day,
       ((sum(pm25 * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100)::DECIMAL(8,2) AS level
FROM ${usable_pm25}
GROUP BY ALL
