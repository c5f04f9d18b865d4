-- Per city and time, the reading stored last.
SELECT *
FROM fact_air_quality
WHERE city_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_id, ts ORDER BY record_id DESC) = 1
