SELECT city_id, pollutant, len(sorted) AS samples, sorted[(samples * 50 + 99) // 100] AS p50,
       sorted[(samples * 90 + 99) // 100] AS p90, sorted[(samples * 98 + 99) // 100] AS p98
FROM (SELECT city_id, pollutant, list(value ORDER BY value) AS sorted FROM ${usable_values} GROUP BY ALL)
