-- Per site and pollutant: NULL, NaN, negative, high (1000 or more) and valid value counts.
WITH long AS (
    SELECT datetime, site, 'pm25' AS pollutant, pm25 AS value FROM air_quality
    UNION ALL SELECT datetime, site, 'pm10', pm10 FROM air_quality
    UNION ALL SELECT datetime, site, 'no2', no2 FROM air_quality
),
usable AS (SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value))
SELECT site, pollutant, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(value)) AS n_nan,
       count(*) FILTER (WHERE NOT isnan(value) AND value < 0) AS n_negative,
       count(*) FILTER (WHERE NOT isnan(value) AND value >= 1000) AS n_high,
       count(*) FILTER (WHERE NOT isnan(value) AND value >= 0 AND value < 1000) AS n_valid
FROM long GROUP BY 1, 2
