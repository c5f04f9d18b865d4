WITH timed AS (
    SELECT city_id, (epoch_us(broker_ts) - epoch_us(ts)) / 1e6 AS lag,
           ts < max(ts) OVER (PARTITION BY city_id ORDER BY msg_offset) AS behind
    FROM ${decoded_messages}
    WHERE city_id IS NOT NULL AND ts IS NOT NULL)
SELECT city_id, count(*) AS messages, count(*) FILTER (lag > 600) AS late, count(*) FILTER (lag < 0) AS early,
       count(*) FILTER (behind) AS out_of_order, median(lag) AS median_lag, max(lag) AS max_lag
FROM timed
GROUP BY ALL
