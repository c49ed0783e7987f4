-- The newest built tag per platform-day (a short tag outranks any generation), numbered by (day, platform).
WITH parsed AS (
  SELECT tag,
    CASE WHEN regexp_matches(tag, '^(S\d[A-Z0-9]*)_(\d{8})_COPERNICUS_catalogue_(\d{8})$')
           OR regexp_matches(tag, '^(S\d[A-Z0-9]*)_(\d{8})$')
         THEN regexp_extract(tag, '^(S\d[A-Z0-9]*)_', 1) END AS platform,
    regexp_extract(tag, '^S\d[A-Z0-9]*_(\d{8})', 1) AS day,
    CASE WHEN regexp_matches(tag, '^(S\d[A-Z0-9]*)_(\d{8})_COPERNICUS_catalogue_(\d{8})$')
         THEN regexp_extract(tag, '_(\d{8})$', 1) END AS generation
  FROM registry_tags
), best AS (
  SELECT platform, day, arg_max(tag, coalesce(generation, '99999999')) AS tag,
         arg_max(generation, coalesce(generation, '99999999')) AS generation
  FROM parsed WHERE platform IS NOT NULL GROUP BY platform, day
)
SELECT platform, day, tag, generation, row_number() OVER (ORDER BY day, platform) AS seq FROM best
