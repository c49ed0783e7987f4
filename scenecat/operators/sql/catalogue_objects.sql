-- Catalogue CSV objects under known platform prefixes.
SELECT key, split_part(key, '/', 1) AS platform, md5, size, last_modified
FROM csv_listing
WHERE split_part(key, '/', 1) IN ('S1A','S1B','S1C','S1D','S2A','S2B','S2C','S3A','S3B','S5P')
  AND contains(key, '/') AND suffix(key, '.csv')
