-- Usable readings per pollutant and status band over the whole table, with shares.
WITH long AS (
    SELECT datetime, site, 'pm25' AS pollutant, pm25 AS value FROM air_quality
    UNION ALL SELECT datetime, site, 'pm10', pm10 FROM air_quality
    UNION ALL SELECT datetime, site, 'no2', no2 FROM air_quality
),
classified AS (
    SELECT l.pollutant, coalesce(b.status, 'Unknown') AS status
    FROM long l LEFT JOIN status_bands b
      ON b.pollutant = l.pollutant AND b.low <= l.value AND l.value < b.high
    WHERE l.value IS NOT NULL AND NOT isnan(l.value)
)
SELECT pollutant, status, count(*) AS n_readings,
       count(*) / sum(count(*)) OVER (PARTITION BY pollutant) AS share
FROM classified GROUP BY 1, 2 ORDER BY 1, 2
