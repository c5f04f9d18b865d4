SELECT city_id, m.city_name AS sent_name,
       CASE WHEN c.city_name IS NULL THEN 'unknown_id'
            WHEN coalesce(m.city_name, '') = '' THEN 'no_name'
            ELSE 'other_name' END AS finding,
       c.city_name AS stored_name,
       count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM ${decoded_messages} m LEFT JOIN dim_city c USING (city_id)
WHERE city_id IS NOT NULL AND (m.city_name = c.city_name) IS NOT TRUE
GROUP BY ALL
