-- Feed health per site: deliveries, messages, redeliveries, corrections, late and timeless messages.
WITH per_message AS (
    SELECT site, message_id, count(*) AS n FROM reading_feed GROUP BY ALL
),
messages AS (
    SELECT site, sum(n)::BIGINT AS n_deliveries, count(*) AS n_messages,
           count(*) FILTER (WHERE n > 1) AS n_redelivered
    FROM per_message GROUP BY site
),
corrections AS (
    SELECT site, sum(n - 1)::BIGINT AS n_corrections FROM (
        SELECT site, datetime, count(DISTINCT message_id) AS n
        FROM reading_feed WHERE datetime IS NOT NULL GROUP BY site, datetime
    ) GROUP BY site
),
first_deliveries AS (
    SELECT * FROM reading_feed
    QUALIFY row_number() OVER (
        PARTITION BY message_id
        ORDER BY received_at, datetime NULLS FIRST, site NULLS FIRST, pm25 NULLS FIRST,
                 pm10 NULLS FIRST, no2 NULLS FIRST
    ) = 1
),
judged AS (
    SELECT site, count(*) FILTER (WHERE received_at > datetime + INTERVAL 48 HOUR) AS n_late,
           count(*) FILTER (WHERE datetime IS NULL) AS n_no_time
    FROM first_deliveries GROUP BY site
)
SELECT m.site, n_deliveries, n_messages, n_redelivered, coalesce(n_corrections, 0) AS n_corrections,
       coalesce(n_late, 0) AS n_late, coalesce(n_no_time, 0) AS n_no_time
FROM messages m
LEFT JOIN corrections c ON c.site IS NOT DISTINCT FROM m.site
LEFT JOIN judged j ON j.site IS NOT DISTINCT FROM m.site
