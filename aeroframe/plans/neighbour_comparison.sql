-- Each site's daily means beside the median of the sites within 10 km.
WITH means AS (
    SELECT site_id, pollutant, datetime::DATE AS day, avg(value) AS mean
    FROM (UNPIVOT air_quality ON pm25, pm10, no2 INTO NAME pollutant VALUE value)
    JOIN site_names ON name = site
    WHERE NOT isnan(value)
    GROUP BY ALL
),
placed AS (
    SELECT site_id, radians(latitude) AS lat, radians(longitude) AS lon
    FROM sites WHERE NOT isnan(latitude) AND NOT isnan(longitude)
),
near AS (
    SELECT a.site_id, b.site_id AS neighbour_id
    FROM placed a JOIN placed b ON a.site_id <> b.site_id
    WHERE 6371 * acos(least(1, sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lon - b.lon))) <= 10
)
SELECT m.site_id, m.pollutant, m.day, m.mean AS site_mean, count(*) AS n_neighbours,
       median(o.mean) AS neighbour_median, m.mean - median(o.mean) AS difference
FROM means m
JOIN near n ON n.site_id = m.site_id
JOIN means o ON o.site_id = n.neighbour_id AND o.pollutant = m.pollutant AND o.day = m.day
GROUP BY m.site_id, m.pollutant, m.day, m.mean
