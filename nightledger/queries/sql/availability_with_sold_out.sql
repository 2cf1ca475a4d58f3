-- uses: counted_rows
SELECT city, snapshot, date, open_rows AS available, total, total - open_rows AS booked,
       open_rows / total AS available_ratio, open_rows = 0 AS sold_out
FROM (SELECT city, snapshot, date, count(*) FILTER (is_open) AS open_rows, count(*) AS total
      FROM counted_rows
      GROUP BY ALL)
