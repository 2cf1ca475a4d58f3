-- uses: extract_catalog
SELECT city, row_number() OVER (PARTITION BY page_id, table_no ORDER BY e.ordinal)::INT AS ordinal,
       url, date, file
FROM extract_catalog e
WHERE url IS NOT NULL AND date IS NOT NULL AND file IS NOT NULL
QUALIFY rank() OVER (PARTITION BY city ORDER BY fetched_at DESC, page_id DESC, table_no DESC) = 1
