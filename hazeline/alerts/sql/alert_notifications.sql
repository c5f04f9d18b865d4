WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, epoch_us(ts) AS micros, alert_level IS NOT DISTINCT FROM 'CRITICAL' AS critical,
           row_number() OVER (PARTITION BY city_id, pollutant ORDER BY ts, alert_id) AS place,
           count(*) OVER (PARTITION BY city_id, pollutant) AS total
    FROM fact_alerts
    WHERE city_id IS NOT NULL AND pollutant IS NOT NULL),
sent AS (
    SELECT *, 'first' AS reason FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.*, if(n.micros - s.micros >= 21600000000, 'reminder', 'escalation')
    FROM sent s JOIN numbered n ON n.city_id = s.city_id AND n.pollutant = s.pollutant AND n.place > s.place
    WHERE n.micros - s.micros >= 21600000000 OR n.critical AND NOT s.critical
    QUALIFY row_number() OVER (PARTITION BY n.city_id, n.pollutant ORDER BY n.place) = 1)
SELECT alert_id, city_id, pollutant, ts, alert_level, reason,
       coalesce(lead(place) OVER (PARTITION BY city_id, pollutant ORDER BY place), total + 1) - place - 1 AS held_back
FROM sent
