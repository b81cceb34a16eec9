-- Hours of each month with a usable reading, per site and pollutant, over the hours in the month.
WITH long AS (
    SELECT datetime, site, 'pm25' AS pollutant, pm25 AS value FROM air_quality
    UNION ALL SELECT datetime, site, 'pm10', pm10 FROM air_quality
    UNION ALL SELECT datetime, site, 'no2', no2 FROM air_quality
),
usable AS (SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value)),
hours AS (
    SELECT DISTINCT site, pollutant, CAST(date_trunc('month', datetime) AS DATE) AS month,
           date_trunc('hour', datetime) AS hour
    FROM usable
)
SELECT site, pollutant, month, count(*) AS n_hours,
       CAST(day(last_day(month)) * 24 AS BIGINT) AS hours_in_month,
       count(*) / (day(last_day(month)) * 24) AS capture_rate
FROM hours GROUP BY 1, 2, 3
