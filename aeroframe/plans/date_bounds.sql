-- Offered date range: earliest date floored at 2024-01-01, latest date.
SELECT CASE WHEN min(datetime) IS NULL THEN NULL
            ELSE greatest(CAST(min(datetime) AS DATE), DATE '2024-01-01') END AS min_date,
       CAST(max(datetime) AS DATE) AS max_date
FROM air_quality
