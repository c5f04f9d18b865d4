WITH centred AS (
    SELECT *, (pm25 * 100)::BIGINT AS hundredths, median(hundredths) OVER (PARTITION BY city_id, ts::DATE) AS middle
    FROM ${usable_pm25}
    QUALIFY count(*) OVER (PARTITION BY city_id, ts::DATE) >= 12),
spread AS (SELECT *, median(abs(hundredths - middle)) OVER (PARTITION BY city_id, ts::DATE) AS mad FROM centred)
SELECT record_id, city_id, ts, pm25, middle / 100 AS day_median, mad / 100 AS day_mad,
       (hundredths - middle) / mad AS score
FROM spread
WHERE mad > 0 AND abs(hundredths - middle) > 6 * mad
