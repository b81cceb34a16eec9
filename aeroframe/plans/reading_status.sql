-- Every reading of every pollutant with its status band; NULL, NaN and out-of-band values are Unknown.
WITH long AS (
    SELECT datetime, site, 'pm25' AS pollutant, pm25 AS value FROM air_quality
    UNION ALL SELECT datetime, site, 'pm10', pm10 FROM air_quality
    UNION ALL SELECT datetime, site, 'no2', no2 FROM air_quality
)
SELECT l.datetime, l.site, l.pollutant, l.value,
       coalesce(b.status, 'Unknown') AS status, coalesce(b.color, '#757575') AS color
FROM long l LEFT JOIN status_bands b
  ON b.pollutant = l.pollutant AND NOT isnan(l.value) AND b.low <= l.value AND l.value < b.high
