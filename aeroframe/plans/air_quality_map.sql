-- Weekly means per cell of 0.05 degrees from the sites within 20 km of its centre.
WITH means AS (
    SELECT site_id, pollutant, date_trunc('week', datetime)::DATE AS week, avg(value) AS mean
    FROM (UNPIVOT air_quality ON pm25, pm10, no2 INTO NAME pollutant VALUE value)
    JOIN site_names ON name = site
    WHERE NOT isnan(value)
    GROUP BY ALL
),
placed AS (
    SELECT DISTINCT site_id, latitude AS lat, longitude AS lon FROM sites WHERE NOT isnan(latitude) AND NOT isnan(longitude)
),
lats AS (SELECT unnest(range(floor(min(lat) * 20)::INT - 5, floor(max(lat) * 20)::INT + 6))::INT AS lat_cell FROM placed),
lons AS (SELECT unnest(range(floor(min(lon) * 20)::INT - 15, floor(max(lon) * 20)::INT + 16))::INT AS lon_cell FROM placed),
near AS (
    SELECT site_id, lat_cell, lon_cell,
           2 * 6371 * asin(sqrt(sin(radians(0.05 * (lat_cell + 0.5) - lat) / 2) ** 2
               + cos(radians(lat)) * cos(radians(0.05 * (lat_cell + 0.5))) * sin(radians(0.05 * (lon_cell + 0.5) - lon) / 2) ** 2)) AS km
    FROM placed JOIN lats ON abs(0.05 * (lat_cell + 0.5) - lat) < 0.2 JOIN lons ON abs(0.05 * (lon_cell + 0.5) - lon) < 0.7
    WHERE km <= 20
)
SELECT pollutant, week, lat_cell, lon_cell, count(*) AS n_sites, sum(mean / km ** 2) / sum(1 / km ** 2) AS estimate
FROM means JOIN near USING (site_id)
GROUP BY ALL
