-- KPI summary of the two-site 2024 selection (answered from the rollup, same result).
WITH long AS (
    SELECT datetime, site, 'pm25' AS pollutant, pm25 AS value FROM air_quality
    UNION ALL SELECT datetime, site, 'pm10', pm10 FROM air_quality
    UNION ALL SELECT datetime, site, 'no2', no2 FROM air_quality
),
sel AS (
    SELECT * FROM long
    WHERE datetime >= TIMESTAMP '2024-01-01 00:00:00'
      AND datetime < TIMESTAMP '2025-01-01 00:00:00'
      AND site IN ('Varrowind Central Supersite', 'Birmingham')
      AND value IS NOT NULL AND NOT isnan(value)
),
weeks AS (
    SELECT pollutant, CAST(date_trunc('week', datetime) AS DATE) AS week, avg(value) AS mean_value
    FROM sel GROUP BY 1, 2
),
kpi AS (
    SELECT s.pollutant, avg(s.value) AS mean_value, min(s.value) AS min_value,
           max(s.value) AS max_value
    FROM sel s GROUP BY 1
),
kpis AS (
    SELECT k.pollutant, k.mean_value, k.min_value, k.max_value, g.guideline,
           (SELECT count(*) FROM weeks w WHERE w.pollutant = k.pollutant
                                          AND w.mean_value > g.guideline) AS exceedance_weeks
    FROM kpi k LEFT JOIN guidelines g ON g.pollutant = k.pollutant
)
SELECT * FROM kpis ORDER BY pollutant
