-- Site and time pairs held by two or more rows, with the number of distinct value triples.
WITH versions AS (
    SELECT site, datetime, pm25, pm10, no2, count(*) AS n
    FROM air_quality GROUP BY ALL
)
SELECT site, datetime, sum(n)::BIGINT AS n_rows, count(*) AS n_versions, count(*) > 1 AS conflicting
FROM versions GROUP BY 1, 2
HAVING sum(n) > 1
