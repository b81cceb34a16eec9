-- Runs of consecutive days whose mean stays in one status band, per site and pollutant.
WITH days AS (
    SELECT site, pollutant, datetime::DATE AS day, avg(value) AS mean
    FROM (UNPIVOT air_quality ON pm25, pm10, no2 INTO NAME pollutant VALUE value)
    WHERE NOT isnan(value)
    GROUP BY ALL
),
banded AS (
    SELECT d.site, d.pollutant, d.day, coalesce(b.status, 'Unknown') AS status,
           coalesce(b.color, '#757575') AS color
    FROM days d
    LEFT JOIN status_bands b ON b.pollutant = d.pollutant AND b.low <= d.mean AND d.mean < b.high
),
breaks AS (
    SELECT *, coalesce(lag(day) OVER w <> day - 1 OR lag(status) OVER w <> status, TRUE) AS starts
    FROM banded WINDOW w AS (PARTITION BY site, pollutant ORDER BY day)
),
numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY site, pollutant ORDER BY day) AS run FROM breaks
)
SELECT site, pollutant, min(day) AS start_day, max(day) AS end_day, count(*) AS n_days,
       any_value(status) AS status, any_value(color) AS color
FROM numbered GROUP BY site, pollutant, run
