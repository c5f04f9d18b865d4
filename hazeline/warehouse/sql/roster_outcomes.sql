-- What becomes of each roster line, apart from the new ids.
WITH lines AS (
    SELECT line_id, city_name, country,
           TRY_CAST(latitude::VARCHAR AS DECIMAL(9,6)) AS lat, TRY_CAST(longitude::VARCHAR AS DECIMAL(9,6)) AS lon,
           (city_name IS NULL OR length(city_name) > 100 OR length(country) > 10
            OR latitude IS NOT NULL AND lat IS NULL OR longitude IS NOT NULL AND lon IS NULL) IS TRUE AS rejected,
           (SELECT min(city_id) FROM dim_city c
            WHERE c.city_name = r.city_name AND c.country IS NOT DISTINCT FROM r.country) AS known_id
    FROM city_roster r)
SELECT line_id,
       CASE WHEN rejected THEN 'rejected'
            WHEN known_id IS NOT NULL THEN 'exists'
            WHEN line_id = min(line_id) OVER (PARTITION BY city_name, country, rejected) THEN 'inserted'
            ELSE 'repeated' END AS outcome,
       CASE WHEN outcome = 'exists' THEN known_id END AS existing_city_id,
       CASE WHEN outcome = 'inserted' THEN lat END AS latitude,
       CASE WHEN outcome = 'inserted' THEN lon END AS longitude
FROM lines
