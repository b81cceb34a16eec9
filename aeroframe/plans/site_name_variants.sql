-- Distinct raw site strings sharing a normal form (trimmed, NFC, lower-cased) with another.
WITH names AS (
    SELECT site_raw, count(*) AS n_rows FROM raw_measurements
    WHERE site_raw IS NOT NULL GROUP BY 1
),
folded AS (
    SELECT lower(nfc_normalize(trim(site_raw, ' ' || chr(9) || chr(13) || chr(10)))) AS normal_form,
           site_raw, n_rows
    FROM names
)
SELECT normal_form, site_raw AS variant, n_rows FROM folded
WHERE normal_form <> ''
  AND normal_form IN (SELECT normal_form FROM folded GROUP BY 1 HAVING count(*) > 1)
