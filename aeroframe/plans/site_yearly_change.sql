-- Median change per year between equal calendar months, per site and pollutant.
WITH months AS (
    SELECT site, pollutant, year(datetime) AS y, month(datetime) AS m, avg(value) AS mean
    FROM (UNPIVOT air_quality ON pm25, pm10, no2 INTO NAME pollutant VALUE value)
    WHERE NOT isnan(value)
    GROUP BY ALL
)
SELECT a.site, a.pollutant, count(*) AS n_pairs, median((b.mean - a.mean) / (b.y - a.y)) AS change_per_year
FROM months a
JOIN months b ON a.site IS NOT DISTINCT FROM b.site AND a.pollutant = b.pollutant AND a.m = b.m AND a.y < b.y
GROUP BY a.site, a.pollutant
