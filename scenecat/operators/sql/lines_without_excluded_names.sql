-- Catalogue lines less Sentinel-1 products whose name matches the CARD exclusion pattern.
SELECT source_key, line_no, Id, Name
FROM catalog_rows
WHERE NOT (substr(source_key, 1, 2) = 'S1'
           AND regexp_matches(coalesce(Name, ''), '_CARD[-_][A-Z0-9]+$'))
