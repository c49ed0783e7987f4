-- Published datasets from the bucket listing: months, file count, bytes and folder.
WITH f AS (
  SELECT regexp_extract(Key, '^([^/]+)\.parquet/(\d{4}-\d{2})\.parquet$', 1) AS id,
         regexp_extract(Key, '^([^/]+)\.parquet/(\d{4}-\d{2})\.parquet$', 2) AS month, Size
  FROM bucket_objects WHERE regexp_full_match(Key, '([^/]+)\.parquet/(\d{4}-\d{2})\.parquet')
)
SELECT replace(id, '-', '_') AS name, regexp_extract(id, '^(.*)-[^-]*$', 1) AS mission,
       regexp_extract(id, '-([^-]*)$', 1) AS collection, min(month) AS first_month, max(month) AS last_month,
       count(*)::INTEGER AS files, sum(Size)::BIGINT AS bytes,
       'https://data.example.org/catalogue/' || id || '.parquet/' AS folder
FROM f GROUP BY id
