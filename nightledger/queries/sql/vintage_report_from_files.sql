-- swaps: calendar_rows for ingest_calendar_files
-- swaps: listing_rows for raw_listing_rows
-- uses: write_vintages
SELECT * FROM write_vintages
