-- The landed files that have a snapshot path.
SELECT *, split_part(path, '/', 1) AS city,
       try_cast(split_part(path, '/', 2)[1:7] || '-01' AS DATE) AS snapshot,
       split_part(path, '/', 2)[9:-8] AS kind
FROM landed_files
WHERE regexp_full_match(path, '[^/]+/\d{4}-(0[1-9]|1[0-2])-[a-z]+\.csv\.gz')
  AND path NOT LIKE '%/0000-%'
