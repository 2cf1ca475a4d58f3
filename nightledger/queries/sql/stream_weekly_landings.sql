SELECT split_part(path, '/', 1) AS city,
       date_trunc('week', timezone('UTC', landed_at))::DATE AS week_start, count(*) AS files,
       sum(length)::BIGINT AS bytes, count(*) FILTER (length = 0) AS empty_files
FROM landed_files
WHERE path LIKE '%/%'
GROUP BY ALL
