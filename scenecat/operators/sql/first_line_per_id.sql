-- The first line (smallest line_no) of each non-null Id within each catalogue file.
SELECT source_key, Id, line_no, Name, ContentLength, IngestionDate, ContentDate_Start, ContentDate_End,
       ModificationDate, Checksum_Algorithm, Checksum_Value, S3Path, Bbox
FROM (
  SELECT *, row_number() OVER (PARTITION BY source_key, Id ORDER BY line_no) AS rn
  FROM catalog_rows WHERE Id IS NOT NULL
) WHERE rn = 1
