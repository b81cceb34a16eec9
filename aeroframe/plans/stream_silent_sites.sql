WITH heard AS (
  SELECT site, received_at, lead(received_at) OVER (PARTITION BY site ORDER BY received_at) AS again
  FROM reading_feed WHERE site IS NOT NULL
)
SELECT site, received_at AS silent_since, received_at + INTERVAL 72 HOUR AS alarm_at, again AS heard_again
FROM heard
WHERE coalesce(again, (SELECT max(received_at) FROM reading_feed)) > received_at + INTERVAL 72 HOUR
