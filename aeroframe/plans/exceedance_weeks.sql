-- Pooled weeks, all sites, 2024-01-01 to 2025-06-30, whose mean is above the guideline.
WITH long AS (
    SELECT datetime, site, 'pm25' AS pollutant, pm25 AS value FROM air_quality
    UNION ALL SELECT datetime, site, 'pm10', pm10 FROM air_quality
    UNION ALL SELECT datetime, site, 'no2', no2 FROM air_quality
),
weeks AS (
    SELECT pollutant, CAST(date_trunc('week', datetime) AS DATE) AS week, avg(value) AS mean_value
    FROM long
    WHERE datetime >= TIMESTAMP '2024-01-01 00:00:00'
      AND datetime < TIMESTAMP '2025-07-01 00:00:00'
      AND value IS NOT NULL AND NOT isnan(value)
    GROUP BY 1, 2
)
SELECT w.pollutant, w.week, w.mean_value
FROM weeks w JOIN guidelines g ON g.pollutant = w.pollutant
WHERE w.mean_value > g.guideline
ORDER BY 1, 2
