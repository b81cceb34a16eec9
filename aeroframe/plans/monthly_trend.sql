-- Monthly pooled statistics per pollutant over the whole table, with exceedance flags.
WITH long AS (
    SELECT datetime, site, 'pm25' AS pollutant, pm25 AS value FROM air_quality
    UNION ALL SELECT datetime, site, 'pm10', pm10 FROM air_quality
    UNION ALL SELECT datetime, site, 'no2', no2 FROM air_quality
),
usable AS (SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value)),
months AS (
    SELECT pollutant, CAST(date_trunc('month', datetime) AS DATE) AS month,
           avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
           count(*) AS n_readings
    FROM usable GROUP BY 1, 2
)
SELECT m.*, g.guideline, m.mean_value > g.guideline AS exceeds
FROM months m LEFT JOIN guidelines g ON g.pollutant = m.pollutant
ORDER BY 1, 2
