-- uses: daily_rows
SELECT city, snapshot,
       row_number() OVER (PARTITION BY city, snapshot ORDER BY usual - booked, date)::INT AS place,
       date, booked, usual, booked - usual AS excess
FROM (SELECT d.city, d.snapshot, d.date, d.booked, median(n.booked) AS usual
      FROM (SELECT *, unnest([-28, -21, -14, -7, 7, 14, 21, 28]) AS shift FROM daily_rows) d
      JOIN daily_rows n ON n.city = d.city AND n.snapshot = d.snapshot AND n.date = d.date + d.shift
      GROUP BY ALL)
WHERE booked > usual
QUALIFY place <= 10
