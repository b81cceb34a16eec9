-- Per arrival hour: deliveries, distinct messages, late deliveries, mean and maximum delay in seconds.
SELECT date_trunc('hour', received_at) AS arrival_hour,
       count(*) AS n_deliveries,
       count(DISTINCT message_id) AS n_messages,
       count(*) FILTER (WHERE received_at > datetime + INTERVAL 48 HOUR) AS n_late,
       avg((epoch_us(received_at) - epoch_us(datetime)) / 1e6) AS mean_delay_seconds,
       max((epoch_us(received_at) - epoch_us(datetime)) / 1e6) AS max_delay_seconds
FROM reading_feed
GROUP BY 1
ORDER BY 1
