-- uses: dated_rows, parse_long_date
SELECT page_id, fetched_at, table_no, ordinal, city, url, date, file
FROM dated_rows LEFT JOIN parse_long_date USING (date_text)
