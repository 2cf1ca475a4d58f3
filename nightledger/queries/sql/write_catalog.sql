-- uses: fetchable_entries
SELECT city, row_number() OVER (PARTITION BY city ORDER BY e.ordinal)::INT AS ordinal,
       url, date, file
FROM fetchable_entries e
