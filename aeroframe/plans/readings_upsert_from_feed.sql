-- Readings with feed values replacing every row of a site-time pair that the feed reports.
WITH latest AS (
    SELECT site, datetime,
           arg_max_null(pm25, (received_at, message_id)) AS pm25,
           arg_max_null(pm10, (received_at, message_id)) AS pm10,
           arg_max_null(no2, (received_at, message_id)) AS no2
    FROM reading_feed WHERE site IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2
)
SELECT a.datetime, a.site, a.pm25, a.pm10, a.no2 FROM air_quality a
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.site = a.site AND l.datetime = a.datetime)
UNION ALL
SELECT datetime, site, pm25, pm10, no2 FROM latest
