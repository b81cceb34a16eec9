-- First and last reading time and row count per site.
SELECT site, min(datetime) AS first_reading, max(datetime) AS last_reading, count(*) AS n_rows
FROM air_quality GROUP BY site
