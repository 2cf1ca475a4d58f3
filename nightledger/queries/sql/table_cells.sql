-- uses: body_rows
SELECT page_id, table_no, city, date_text, url, file FROM body_rows
