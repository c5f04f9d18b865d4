WITH hours AS (SELECT city_id, epoch(hour_start)::BIGINT // 3600 AS hour, pm25 FROM ${hourly_pm25}),
pairs AS (
    SELECT city_id, neighbour_id
    FROM ${city_distances}
    WHERE distance_km <= 25 AND city_id IN (SELECT city_id FROM hours) AND neighbour_id IN (SELECT city_id FROM hours)
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY distance_km, neighbour_id) <= 3),
shifted AS (SELECT *, unnest(range(-6, 7))::INT AS lag_hours FROM pairs JOIN hours USING (city_id))
SELECT a.city_id, neighbour_id, lag_hours, corr(a.pm25, b.pm25) AS correlation, count(*) AS matched_hours
FROM shifted a JOIN hours b ON b.city_id = neighbour_id AND b.hour = a.hour + lag_hours
GROUP BY a.city_id, neighbour_id, lag_hours
HAVING count(*) >= 48 AND max(a.pm25) - min(a.pm25) > 1e-9 AND max(b.pm25) - min(b.pm25) > 1e-9
QUALIFY row_number() OVER (PARTITION BY a.city_id, neighbour_id ORDER BY round(correlation, 12) DESC, lag_hours) = 1
