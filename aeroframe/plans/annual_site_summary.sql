-- Annual mean, data capture and exceedance days per listed site, pollutant and year.
WITH readings AS (
    SELECT site_id, pollutant, datetime, value
    FROM (UNPIVOT air_quality ON pm25, pm10, no2 INTO NAME pollutant VALUE value)
    JOIN site_names ON name = site
    WHERE NOT isnan(value)
),
years AS (
    SELECT site_id, pollutant, year(datetime) AS year, avg(value) AS annual_mean,
           count(DISTINCT date_trunc('hour', datetime)) AS n_hours
    FROM readings GROUP BY ALL
),
days AS (
    SELECT site_id, pollutant, year(datetime) AS year, datetime::DATE AS day, avg(value) AS mean
    FROM readings GROUP BY ALL
),
over_limit AS (
    SELECT site_id, pollutant, year, count(*) FILTER (WHERE mean > guideline_24h) AS n
    FROM days JOIN period_guidelines USING (pollutant) GROUP BY ALL
)
SELECT y.site_id, s.display_name, y.pollutant, y.year::INT AS year, y.annual_mean,
       y.n_hours / (24 * dayofyear(make_date(y.year, 12, 31))) AS data_capture,
       o.n AS exceedance_days, g.guideline_annual, y.annual_mean > g.guideline_annual AS exceeds_annual
FROM years y
LEFT JOIN over_limit o USING (site_id, pollutant, year)
LEFT JOIN period_guidelines g USING (pollutant)
LEFT JOIN sites s USING (site_id)
