-- uses: vintage_matrix
SELECT city, 0 AS line_no, 'year-month,' || string_agg(vintage, ',' ORDER BY column_no) AS line
FROM vintage_matrix
WHERE row_no = 1
GROUP BY city
UNION ALL
SELECT city, row_no,
       year_month || ',' || string_agg(coalesce(booked::VARCHAR, ''), ',' ORDER BY column_no)
FROM vintage_matrix
GROUP BY city, row_no, year_month
