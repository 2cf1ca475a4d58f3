-- The catalog entries that have a link and a destination.
-- uses: scan_catalog
SELECT * FROM scan_catalog WHERE url IS NOT NULL AND destination IS NOT NULL
