-- The readings whose index is predicted.
SELECT record_id, if(aqi BETWEEN 1 AND 5, 'test', 'impute') AS usage, aqi
FROM fact_air_quality
WHERE pm25 >= 0 AND pm10 >= 0 AND co >= 0 AND no2 >= 0 AND o3 >= 0 AND so2 >= 0
  AND (usage = 'impute' OR ts::DATE >= ${first_test_day})
