-- Roadside sites against the pooled urban background, week by week.
WITH readings AS (
    SELECT s.site_id, s.display_name, s.site_type, pollutant, date_trunc('week', datetime)::DATE AS week, value
    FROM (UNPIVOT air_quality ON no2, pm10 INTO NAME pollutant VALUE value)
    JOIN site_names ON name = site
    JOIN sites s USING (site_id)
    WHERE NOT isnan(value) AND datetime >= '2024-04-01' AND datetime < '2025-03-31'
),
background AS (
    SELECT pollutant, week, avg(value) AS background_mean
    FROM readings WHERE site_type = 'Urban Background' GROUP BY ALL
)
SELECT site_id, display_name, pollutant, week, avg(value) AS mean_value, count(*) AS n_readings,
       any_value(background_mean) AS background_mean,
       avg(value) - any_value(background_mean) AS increment
FROM readings LEFT JOIN background USING (pollutant, week)
WHERE site_type = 'Roadside'
GROUP BY site_id, display_name, pollutant, week
