-- Overall figures per pollutant of counted feed messages, all sites.
WITH first AS (
    SELECT message_id, arg_min_null(received_at, received_at) AS received_at,
           arg_min_null(datetime, received_at) AS datetime, arg_min_null(site, received_at) AS site,
           arg_min_null(pm25, received_at) AS pm25, arg_min_null(pm10, received_at) AS pm10,
           arg_min_null(no2, received_at) AS no2
    FROM reading_feed GROUP BY message_id
),
counted AS (
    SELECT * FROM first WHERE datetime IS NOT NULL AND received_at <= datetime + INTERVAL 48 HOUR
),
long AS (
    SELECT site, datetime, 'pm25' AS pollutant, pm25 AS value FROM counted
    UNION ALL SELECT site, datetime, 'pm10', pm10 FROM counted
    UNION ALL SELECT site, datetime, 'no2', no2 FROM counted
),
usable AS (SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value)),
weeks AS (
    SELECT pollutant, avg(value) AS mean_value FROM usable
    GROUP BY pollutant, date_trunc('week', datetime)
),
overall AS (
    SELECT pollutant, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
           count(*) AS n_readings
    FROM usable GROUP BY 1
)
SELECT o.pollutant, o.mean_value, o.min_value, o.max_value, o.n_readings, g.guideline,
       (SELECT count(*) FROM weeks w WHERE w.pollutant = o.pollutant AND w.mean_value > g.guideline) AS exceedance_weeks
FROM overall o LEFT JOIN guidelines g ON g.pollutant = o.pollutant
