SELECT time_bucket(INTERVAL 30 SECOND, broker_ts) AS batch_start,
       count(*) AS messages,
       count(*) FILTER (reasons IS NULL) AS readings,
       count(reasons) AS rejected,
       sum(CASE WHEN reasons IS NULL
                THEN len(list_filter([pm25 > 35, pm10 > 50, no2 > 100, aqi > 4], lambda broken: broken))
                ELSE 0 END)::BIGINT AS alerts
FROM ${screened_messages}
GROUP BY ALL
