-- Per site and pollutant: days with usable readings and days whose mean is above the guideline.
WITH long AS (
    SELECT datetime, site, 'pm25' AS pollutant, pm25 AS value FROM air_quality
    UNION ALL SELECT datetime, site, 'pm10', pm10 FROM air_quality
    UNION ALL SELECT datetime, site, 'no2', no2 FROM air_quality
),
days AS (
    SELECT site, pollutant, CAST(datetime AS DATE) AS day, avg(value) AS mean_value
    FROM long WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3
)
SELECT d.site, d.pollutant, count(*) AS days_with_data,
       count(*) FILTER (WHERE d.mean_value > g.guideline) AS exceedance_days,
       max(g.guideline) AS guideline
FROM days d LEFT JOIN guidelines g ON g.pollutant = d.pollutant
GROUP BY 1, 2
