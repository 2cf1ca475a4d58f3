-- The calendar rows of the latest snapshot that has their date.
-- uses: priced_rows
SELECT * FROM priced_rows
WHERE date IS NOT NULL
QUALIFY snapshot = max(snapshot) OVER (PARTITION BY city, date)
