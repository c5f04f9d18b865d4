WITH id_map AS (SELECT city_id, min(city_id) OVER (PARTITION BY city_name, country) AS kept_city_id FROM dim_city)
SELECT *,
       (SELECT count(*) FROM fact_air_quality JOIN id_map USING (city_id) WHERE kept_city_id = m.city_id) AS readings,
       (SELECT count(*) FROM fact_alerts JOIN id_map USING (city_id) WHERE kept_city_id = m.city_id) AS alerts
FROM id_map m
