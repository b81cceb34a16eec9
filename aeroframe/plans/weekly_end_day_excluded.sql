-- Weekly pooled pm25 statistics at two sites, readings on the end day (2024-12-31) left out.
SELECT 'pm25' AS pollutant,
       CAST(date_trunc('week', datetime) AS DATE) AS week,
       avg(pm25) AS mean_value, min(pm25) AS min_value, max(pm25) AS max_value,
       count(*) AS n_readings
FROM air_quality
WHERE datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND datetime < TIMESTAMP '2024-12-31 00:00:00'
  AND site IN ('Varrowind Central Supersite', 'Birmingham')
  AND pm25 IS NOT NULL AND NOT isnan(pm25)
GROUP BY 2
ORDER BY 2
