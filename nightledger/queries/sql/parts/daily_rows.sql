-- All and booked calendar rows per stay date.
-- uses: calendar_rows
SELECT city, snapshot, date, count(*) AS total,
       count(*) FILTER (available IS DISTINCT FROM 't') AS booked
FROM calendar_rows
WHERE date IS NOT NULL
GROUP BY ALL
