-- The rows that the summaries count: dated, in a snapshot that has listings.
-- uses: attached_rows, listing_rows
SELECT * FROM attached_rows SEMI JOIN listing_rows USING (city, snapshot) WHERE date IS NOT NULL
