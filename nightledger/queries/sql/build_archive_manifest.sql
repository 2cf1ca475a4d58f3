-- uses: extract_catalog
SELECT url AS link, city AS region, data, max(fetched_at) AS last_seen
FROM (SELECT *, regexp_extract(file, '^[\s\v\x85\pZ]*([a-z]+)\.csv\.gz[\s\v\x85\pZ]*$', 1) AS data
      FROM extract_catalog
      WHERE url IS NOT NULL
      QUALIFY max(fetched_at) OVER (PARTITION BY city, url)
            < max(fetched_at) OVER (PARTITION BY city))
WHERE date IS NOT NULL AND data <> ''
  AND city || '/' || strftime(date, '%Y-%m') || '-' || data || '.csv.gz'
      NOT IN (SELECT path FROM landed_files)
GROUP BY ALL
