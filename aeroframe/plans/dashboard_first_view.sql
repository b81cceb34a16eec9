-- Opening view: weekly figures of every pollutant at the default site over the offered range.
WITH choice AS (
    SELECT CASE WHEN bool_or(site = 'Varrowind Central Supersite') THEN 'Varrowind Central Supersite'
                WHEN bool_or(site IS NULL) THEN NULL ELSE min(site) END AS site,
           greatest(CAST(min(datetime) AS DATE), DATE '2024-01-01') AS first_day,
           CAST(max(datetime) AS DATE) AS last_day
    FROM air_quality
),
long AS (
    SELECT datetime, site, 'pm25' AS pollutant, pm25 AS value FROM air_quality
    UNION ALL SELECT datetime, site, 'pm10', pm10 FROM air_quality
    UNION ALL SELECT datetime, site, 'no2', no2 FROM air_quality
),
weeks AS (
    SELECT c.site, l.pollutant, CAST(date_trunc('week', l.datetime) AS DATE) AS week,
           avg(l.value) AS mean_value, min(l.value) AS min_value, max(l.value) AS max_value,
           count(*) AS n_readings
    FROM long l JOIN choice c ON l.site = c.site
    WHERE l.datetime >= CAST(c.first_day AS TIMESTAMP)
      AND l.datetime < CAST(c.last_day + INTERVAL 1 DAY AS TIMESTAMP)
      AND l.value IS NOT NULL AND NOT isnan(l.value)
    GROUP BY 1, 2, 3
)
SELECT w.*, g.guideline, w.mean_value > g.guideline AS exceeds
FROM weeks w LEFT JOIN guidelines g ON g.pollutant = w.pollutant
ORDER BY w.pollutant, w.week
