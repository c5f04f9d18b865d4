WITH local_times AS (
    SELECT *, ts + to_hours(floor(longitude / 15 + 0.5)::BIGINT) AS local_ts
    FROM fact_air_quality JOIN dim_city USING (city_id)
    WHERE abs(longitude) <= 180)
SELECT city_id, isodow(local_ts) >= 6 AS weekend, hour(local_ts)::INT AS local_hour, count(*) AS readings,
       avg(pm25) FILTER (pm25 >= 0) AS pm25_mean, avg(no2) FILTER (no2 >= 0) AS no2_mean,
       avg(o3) FILTER (o3 >= 0) AS o3_mean
FROM local_times
GROUP BY ALL
