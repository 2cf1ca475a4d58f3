-- uses: extract_catalog
SELECT c.city, c.fetched_at, c.previous_at, e.url,
       if(min(e.fetched_at) = c.fetched_at, 'added', 'removed') AS change
FROM (SELECT *, lag(fetched_at) OVER (PARTITION BY city ORDER BY fetched_at) AS previous_at
      FROM (SELECT DISTINCT city, fetched_at FROM extract_catalog WHERE url IS NOT NULL)) c
JOIN extract_catalog e ON e.city = c.city AND e.fetched_at BETWEEN c.previous_at AND c.fetched_at
WHERE e.url IS NOT NULL
GROUP BY c.city, c.fetched_at, c.previous_at, e.url
HAVING count(DISTINCT e.fetched_at) = 1
