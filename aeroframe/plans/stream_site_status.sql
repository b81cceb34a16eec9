-- Latest usable reading per site and pollutant from the feed, with its status band.
WITH long AS (
    SELECT site, datetime, received_at, message_id, 'pm25' AS pollutant, pm25 AS value FROM reading_feed
    UNION ALL SELECT site, datetime, received_at, message_id, 'pm10', pm10 FROM reading_feed
    UNION ALL SELECT site, datetime, received_at, message_id, 'no2', no2 FROM reading_feed
),
latest AS (
    SELECT site, pollutant,
           arg_max(datetime, (datetime, received_at, message_id)) AS datetime,
           arg_max(value, (datetime, received_at, message_id)) AS value,
           arg_max(message_id, (datetime, received_at, message_id)) AS message_id
    FROM long
    WHERE site IS NOT NULL AND datetime IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
    GROUP BY 1, 2
)
SELECT l.site, l.pollutant, l.datetime, l.value, l.message_id,
       coalesce(b.status, 'Unknown') AS status, coalesce(b.color, '#757575') AS color
FROM latest l LEFT JOIN status_bands b
  ON b.pollutant = l.pollutant AND b.low <= l.value AND l.value < b.high
