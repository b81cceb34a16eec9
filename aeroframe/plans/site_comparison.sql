-- Weekly statistics per site and pollutant over the whole table, with exceedance flags.
WITH long AS (
    SELECT datetime, site, 'pm25' AS pollutant, pm25 AS value FROM air_quality
    UNION ALL SELECT datetime, site, 'pm10', pm10 FROM air_quality
    UNION ALL SELECT datetime, site, 'no2', no2 FROM air_quality
),
usable AS (SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value)),
site_weeks AS (
    SELECT site, pollutant, CAST(date_trunc('week', datetime) AS DATE) AS week,
           avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
           count(*) AS n_readings
    FROM usable GROUP BY 1, 2, 3
),
flagged AS (
    SELECT w.*, g.guideline, w.mean_value > g.guideline AS exceeds
    FROM site_weeks w LEFT JOIN guidelines g ON g.pollutant = w.pollutant
)
SELECT site, pollutant, week, mean_value, min_value, max_value, n_readings, guideline, exceeds
FROM flagged
