-- Daily rollup of the readings plus every feed message with known site and time, counted once.
WITH first AS (
    SELECT message_id, arg_min_null(received_at, received_at) AS received_at,
           arg_min_null(datetime, received_at) AS datetime, arg_min_null(site, received_at) AS site,
           arg_min_null(pm25, received_at) AS pm25, arg_min_null(pm10, received_at) AS pm10,
           arg_min_null(no2, received_at) AS no2
    FROM reading_feed GROUP BY message_id
),
readings AS (
    SELECT site, datetime, pm25, pm10, no2 FROM air_quality
    UNION ALL
    SELECT site, datetime, pm25, pm10, no2 FROM first WHERE site IS NOT NULL AND datetime IS NOT NULL
),
long AS (
    SELECT site, datetime, 'pm25' AS pollutant, pm25 AS value FROM readings
    UNION ALL SELECT site, datetime, 'pm10', pm10 FROM readings
    UNION ALL SELECT site, datetime, 'no2', no2 FROM readings
)
SELECT site, pollutant, CAST(datetime AS DATE) AS day, sum(value) AS total_value,
       count(*) AS n_readings, min(value) AS min_value, max(value) AS max_value
FROM long WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3
