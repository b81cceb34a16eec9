-- The preferred site 'Birmingham' if present, else the first site (NULL first); no row for an empty table.
SELECT CASE
         WHEN bool_or(site = 'Birmingham') THEN 'Birmingham'
         WHEN bool_or(site IS NULL) THEN NULL
         ELSE min(site)
       END AS site
FROM air_quality
HAVING count(*) > 0
