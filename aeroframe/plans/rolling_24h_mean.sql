-- Per site, pollutant and hour with readings: the mean over that hour and the 23 hours before it.
WITH long AS (
    SELECT datetime, site, 'pm25' AS pollutant, pm25 AS value FROM air_quality
    UNION ALL SELECT datetime, site, 'pm10', pm10 FROM air_quality
    UNION ALL SELECT datetime, site, 'no2', no2 FROM air_quality
),
hourly AS (
    SELECT site, pollutant, date_trunc('hour', datetime) AS hour,
           sum(value) AS total, count(*) AS n
    FROM long WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3
)
SELECT site, pollutant, hour,
       sum(n) OVER w AS n_readings_24h,
       sum(total) OVER w / sum(n) OVER w AS mean_24h
FROM hourly
WINDOW w AS (PARTITION BY site, pollutant ORDER BY hour
             RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)
