-- Weekly pooled statistics of pm25 at two sites over 2024, with guideline and exceedance flag.
WITH weeks AS (
    SELECT 'pm25' AS pollutant,
           CAST(date_trunc('week', datetime) AS DATE) AS week,
           avg(pm25) AS mean_value, min(pm25) AS min_value, max(pm25) AS max_value,
           count(*) AS n_readings
    FROM air_quality
    WHERE datetime >= TIMESTAMP '2024-01-01 00:00:00'
      AND datetime < TIMESTAMP '2025-01-01 00:00:00'
      AND site IN ('Varrowind Central Supersite', 'Birmingham')
      AND pm25 IS NOT NULL AND NOT isnan(pm25)
    GROUP BY 2
)
SELECT w.pollutant, w.week, w.mean_value, w.min_value, w.max_value, w.n_readings,
       g.guideline, w.mean_value > g.guideline AS exceeds
FROM weeks w LEFT JOIN guidelines g ON g.pollutant = w.pollutant
ORDER BY w.week
