-- First deliveries received more than 48 hours after the reading time, with the delay in seconds.
WITH first AS (
    SELECT message_id, arg_min_null(received_at, received_at) AS received_at,
           arg_min_null(datetime, received_at) AS datetime, arg_min_null(site, received_at) AS site,
           arg_min_null(pm25, received_at) AS pm25, arg_min_null(pm10, received_at) AS pm10,
           arg_min_null(no2, received_at) AS no2
    FROM reading_feed GROUP BY message_id
)
SELECT message_id, site, datetime, received_at,
       CAST(floor(epoch_us(received_at) / 1000000.0 - epoch_us(datetime) / 1000000.0) AS BIGINT) AS delay_seconds
FROM first
WHERE datetime IS NOT NULL AND received_at > datetime + INTERVAL 48 HOUR
