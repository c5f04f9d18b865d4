-- The hours that get a forecast, with their actual value and that of the day before.
SELECT a.city_id, a.hour_start, a.pm25 AS actual, b.pm25 AS baseline
FROM ${hourly_pm25} a JOIN ${hourly_pm25} b ON a.city_id = b.city_id AND a.hour_start = b.hour_start + INTERVAL 24 HOUR
WHERE a.hour_start::DATE >= ${first_test_day}
