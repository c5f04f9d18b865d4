WITH logs AS (
    SELECT *, ln(1 + value) AS x, list_position(['pm25', 'pm10', 'co', 'no2', 'o3', 'so2'], pollutant) AS place
    FROM ${usable_values})
SELECT a.city_id, a.pollutant AS pollutant_a, b.pollutant AS pollutant_b, count(*) AS samples,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM logs a JOIN logs b ON a.record_id = b.record_id AND a.place < b.place
GROUP BY ALL
HAVING count(*) >= 3
