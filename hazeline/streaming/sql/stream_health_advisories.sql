SELECT city_id, date_trunc('hour', ts) - to_hours(back) AS period_start, city_name, country,
       count(aqi) AS readings, count(*) FILTER (aqi > 4) AS bad_readings
FROM ${accepted_readings} JOIN dim_city USING (city_id), range(3) hours(back)
GROUP BY ALL
HAVING bad_readings >= 2 AND 2 * bad_readings > readings
