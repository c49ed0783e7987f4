-- Parsed listing keys on or after their platform's launch day.
WITH k AS (
  SELECT key, regexp_replace(string_split(key, '/')[-1], '\.[cC][sS][vV]$', '') AS stem FROM csv_listing
), p AS (
  SELECT key, regexp_extract(stem, '^(S\d[A-Z0-9]*)_', 1) AS platform,
         regexp_extract(stem, '^S\d[A-Z0-9]*_(\d{8})', 1) AS day
  FROM k WHERE regexp_matches(stem, '^(S\d[A-Z0-9]*)_(\d{8})_COPERNICUS_catalogue_(\d{8})$')
            OR regexp_matches(stem, '^(S\d[A-Z0-9]*)_(\d{8})$')
)
SELECT key, platform, day FROM p
WHERE day >= coalesce(CASE platform WHEN 'S1A' THEN '20140403' WHEN 'S1B' THEN '20160425'
                                    WHEN 'S1C' THEN '20241205' WHEN 'S1D' THEN '20251104' END, '')
