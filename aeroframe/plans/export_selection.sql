-- The two-site 2024 selection in long form, as exported to CSV and read back.
WITH long AS (
    SELECT datetime, site, 'pm25' AS pollutant, pm25 AS value FROM air_quality
    UNION ALL SELECT datetime, site, 'pm10', pm10 FROM air_quality
    UNION ALL SELECT datetime, site, 'no2', no2 FROM air_quality
)
SELECT datetime, site, pollutant, value FROM long
WHERE datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND datetime < TIMESTAMP '2025-01-01 00:00:00'
  AND site IN ('Varrowind Central Supersite', 'Birmingham')
  AND value IS NOT NULL AND NOT isnan(value)
