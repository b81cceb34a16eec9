-- Sum, count, min and max of usable values per site, pollutant and day.
WITH long AS (
    SELECT datetime, site, 'pm25' AS pollutant, pm25 AS value FROM air_quality
    UNION ALL SELECT datetime, site, 'pm10', pm10 FROM air_quality
    UNION ALL SELECT datetime, site, 'no2', no2 FROM air_quality
),
usable AS (SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value))
SELECT site, pollutant, CAST(datetime AS DATE) AS day, sum(value) AS total_value,
       count(*) AS n_readings, min(value) AS min_value, max(value) AS max_value
FROM usable GROUP BY 1, 2, 3
