-- uses: body_rows
SELECT page_id, fetched_at, table_no,
       row_number() OVER (PARTITION BY page_id, table_no ORDER BY row_no)::INT AS ordinal,
       city, date_text, url, file
FROM body_rows
WHERE date_text IS DISTINCT FROM 'N/A'
