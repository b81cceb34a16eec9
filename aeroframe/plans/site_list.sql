-- Distinct sites, binary order, NULL first.
SELECT DISTINCT site FROM air_quality ORDER BY site ASC NULLS FIRST
