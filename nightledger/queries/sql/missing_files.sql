-- uses: scan_catalog
SELECT * FROM scan_catalog
WHERE destination IS NOT NULL AND destination NOT IN (SELECT path FROM landed_files)
