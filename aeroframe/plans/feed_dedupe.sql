-- One row per feed message: the delivery with the earliest received_at.
WITH first AS (
    SELECT message_id, arg_min_null(received_at, received_at) AS received_at,
           arg_min_null(datetime, received_at) AS datetime, arg_min_null(site, received_at) AS site,
           arg_min_null(pm25, received_at) AS pm25, arg_min_null(pm10, received_at) AS pm10,
           arg_min_null(no2, received_at) AS no2
    FROM reading_feed GROUP BY message_id
)
SELECT message_id, received_at, datetime, site, pm25, pm10, no2 FROM first
