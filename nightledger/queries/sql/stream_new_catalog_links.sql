-- uses: extract_catalog
SELECT city, url, min(fetched_at) AS first_seen
FROM extract_catalog
WHERE url IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
