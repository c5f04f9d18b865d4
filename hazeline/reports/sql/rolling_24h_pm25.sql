SELECT record_id, city_id, ts, count(*) OVER w AS samples, avg(pm25) OVER w AS mean_24h, max(pm25) OVER w AS max_24h,
       sum(pm25) OVER w > 35 * count(*) OVER w AS over_limit
FROM ${usable_pm25}
WINDOW w AS (PARTITION BY city_id ORDER BY epoch_us(ts) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
