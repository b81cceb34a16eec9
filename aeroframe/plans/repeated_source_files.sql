-- Raw files whose set of rows equals another file's, with the first such file by name.
WITH content AS (
    SELECT source_file,
           list((line_no, date_raw, site_raw, pm25_raw, pm10_raw, no2_raw) ORDER BY line_no) AS body
    FROM raw_measurements GROUP BY source_file
),
grouped AS (
    SELECT source_file,
           min(source_file) OVER (PARTITION BY body) AS first_file,
           count(*) OVER (PARTITION BY body) AS n_files
    FROM content
)
SELECT source_file, first_file AS duplicate_of
FROM grouped WHERE n_files > 1 AND source_file <> first_file
