-- Chart series of the all-site weekly trend, 2024-01-01 to 2025-06-30.
WITH long AS (
    SELECT datetime, site, 'pm25' AS pollutant, pm25 AS value FROM air_quality
    UNION ALL SELECT datetime, site, 'pm10', pm10 FROM air_quality
    UNION ALL SELECT datetime, site, 'no2', no2 FROM air_quality
),
weeks AS (
    SELECT pollutant, CAST(date_trunc('week', datetime) AS DATE) AS week,
           avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
    FROM long
    WHERE datetime >= TIMESTAMP '2024-01-01 00:00:00'
      AND datetime < TIMESTAMP '2025-07-01 00:00:00'
      AND value IS NOT NULL AND NOT isnan(value)
    GROUP BY 1, 2
),
flagged AS (
    SELECT w.*, g.guideline FROM weeks w LEFT JOIN guidelines g ON g.pollutant = w.pollutant
)
SELECT pollutant, week, 'mean' AS series, mean_value AS value FROM flagged
UNION ALL SELECT pollutant, week, 'max', max_value FROM flagged
UNION ALL SELECT pollutant, week, 'min', min_value FROM flagged
UNION ALL SELECT pollutant, week, 'guideline', guideline FROM flagged WHERE guideline IS NOT NULL
UNION ALL SELECT pollutant, week, 'exceedance', mean_value FROM flagged WHERE mean_value > guideline
