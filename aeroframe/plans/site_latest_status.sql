-- Latest usable reading per site and pollutant (largest value among ties), with its status band.
WITH long AS (
    SELECT datetime, site, 'pm25' AS pollutant, pm25 AS value FROM air_quality
    UNION ALL SELECT datetime, site, 'pm10', pm10 FROM air_quality
    UNION ALL SELECT datetime, site, 'no2', no2 FROM air_quality
),
usable AS (SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value)),
latest AS (
    SELECT site, pollutant, max(datetime) AS datetime,
           arg_max(value, (datetime, value)) AS value
    FROM usable GROUP BY 1, 2
)
SELECT l.site, l.pollutant, l.datetime, l.value,
       coalesce(b.status, 'Unknown') AS status, coalesce(b.color, '#757575') AS color
FROM latest l LEFT JOIN status_bands b
  ON b.pollutant = l.pollutant AND b.low <= l.value AND l.value < b.high
