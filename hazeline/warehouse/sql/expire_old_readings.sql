SELECT utc_day, if(live, 'live', 'archive') AS tier,
       if(live, count(*), count(DISTINCT (city_id, hour(ts)))) AS stored_rows, count(*) AS readings,
       count(*) FILTER (pm25 >= 0) AS pm25_values, (sum(pm25) FILTER (pm25 >= 0))::DECIMAL(18,2) AS pm25_sum,
       max(pm25) FILTER (pm25 >= 0) AS pm25_max
FROM (SELECT *, ts::DATE AS utc_day, utc_day > max(ts::DATE) OVER () - 7 AS live FROM fact_air_quality)
GROUP BY utc_day, live
