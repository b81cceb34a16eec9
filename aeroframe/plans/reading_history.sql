-- Versions of each reading: a message that changes a measure starts the next one.
WITH message AS (
    SELECT * FROM reading_feed
    QUALIFY row_number() OVER (
        PARTITION BY message_id
        ORDER BY received_at NULLS FIRST, datetime NULLS FIRST, site NULLS FIRST, pm25 NULLS FIRST, pm10 NULLS FIRST, no2 NULLS FIRST
    ) = 1
),
compared AS (
    SELECT *, row_number() OVER w = 1 OR pm25 IS DISTINCT FROM lag(pm25) OVER w
           OR pm10 IS DISTINCT FROM lag(pm10) OVER w OR no2 IS DISTINCT FROM lag(no2) OVER w AS starts
    FROM message WHERE site IS NOT NULL AND datetime IS NOT NULL
    WINDOW w AS (PARTITION BY site, datetime ORDER BY received_at, message_id)
)
SELECT site, datetime, row_number() OVER w AS version, pm25, pm10, no2, message_id,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM compared WHERE starts
WINDOW w AS (PARTITION BY site, datetime ORDER BY received_at, message_id)
