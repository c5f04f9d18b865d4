SELECT city_id, city_name, ts, aqi, pm25, pm10, no2,
       CASE WHEN aqi BETWEEN 1 AND 5 THEN ['Good', 'Fair', 'Moderate', 'Poor', 'Very Poor'][aqi]
            ELSE 'Unknown' END AS aqi_label,
       CASE WHEN aqi BETWEEN 1 AND 5 THEN ['#00e400', '#ffff00', '#ff7e00', '#ff0000', '#8f3f97'][aqi]
            ELSE '#gray' END AS aqi_color,
       strftime(ts, '%H:%M:%S') AS clock
FROM fact_air_quality JOIN dim_city USING (city_id)
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY ts DESC, record_id DESC) = 1
