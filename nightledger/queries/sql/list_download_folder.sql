SELECT path, CASE WHEN path LIKE '%/%' THEN split_part(path, '/', 1) END AS city,
       split_part(path, '/', -1) AS file_name, strlen(body) AS length
FROM snapshot_files
WHERE body <> ''
