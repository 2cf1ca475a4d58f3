-- uses: scan_catalog
SELECT city, destination, count(*) AS occurrences FROM scan_catalog GROUP BY ALL
