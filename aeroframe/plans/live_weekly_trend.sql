-- Pooled weekly statistics over stored readings plus counted feed messages (first delivery, not late).
WITH first AS (
    SELECT message_id, arg_min_null(received_at, received_at) AS received_at,
           arg_min_null(datetime, received_at) AS datetime, arg_min_null(site, received_at) AS site,
           arg_min_null(pm25, received_at) AS pm25, arg_min_null(pm10, received_at) AS pm10,
           arg_min_null(no2, received_at) AS no2
    FROM reading_feed GROUP BY message_id
),
readings AS (
    SELECT datetime, pm25, pm10, no2 FROM air_quality
    UNION ALL
    SELECT datetime, pm25, pm10, no2 FROM first
    WHERE datetime IS NOT NULL AND received_at <= datetime + INTERVAL 48 HOUR
),
long AS (
    SELECT datetime, 'pm25' AS pollutant, pm25 AS value FROM readings
    UNION ALL SELECT datetime, 'pm10', pm10 FROM readings
    UNION ALL SELECT datetime, 'no2', no2 FROM readings
),
weeks AS (
    SELECT pollutant, CAST(date_trunc('week', datetime) AS DATE) AS week,
           avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
           count(*) AS n_readings
    FROM long WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
)
SELECT w.*, g.guideline, w.mean_value > g.guideline AS exceeds
FROM weeks w LEFT JOIN guidelines g ON g.pollutant = w.pollutant
