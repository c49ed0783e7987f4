-- Listing keys and registry tags parsed into platform, day, generation, day tag and output path.
WITH stems AS (
  SELECT 'key' AS source, key AS value,
         regexp_replace(string_split(key, '/')[-1], '\.[cC][sS][vV]$', '') AS stem
  FROM csv_listing
  UNION ALL
  SELECT 'tag', tag, tag FROM registry_tags
), parsed AS (
  SELECT source, value, stem,
    CASE WHEN regexp_matches(stem, '^(S\d[A-Z0-9]*)_(\d{8})_COPERNICUS_catalogue_(\d{8})$')
         THEN regexp_extract(stem, '^(S\d[A-Z0-9]*)_', 1)
         WHEN regexp_matches(stem, '^(S\d[A-Z0-9]*)_(\d{8})$') THEN regexp_extract(stem, '^(S\d[A-Z0-9]*)_', 1)
    END AS platform,
    CASE WHEN regexp_matches(stem, '^(S\d[A-Z0-9]*)_(\d{8})_COPERNICUS_catalogue_(\d{8})$')
         THEN regexp_extract(stem, '_(\d{8})_COPERNICUS', 1)
         WHEN regexp_matches(stem, '^(S\d[A-Z0-9]*)_(\d{8})$') THEN regexp_extract(stem, '_(\d{8})$', 1)
    END AS day,
    CASE WHEN regexp_matches(stem, '^(S\d[A-Z0-9]*)_(\d{8})_COPERNICUS_catalogue_(\d{8})$')
         THEN regexp_extract(stem, '_(\d{8})$', 1) END AS generation
  FROM stems
)
SELECT source, value, platform, day, generation, platform || '_' || day AS day_tag,
       CASE WHEN generation IS NOT NULL
            THEN platform || '/' || substr(day, 1, 4) || '/' || substr(day, 5, 2) || '/' || stem || '.parquet'
       END AS relpath
FROM parsed WHERE platform IS NOT NULL
