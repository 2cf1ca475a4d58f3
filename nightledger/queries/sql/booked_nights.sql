SELECT city, snapshot, count(*) FILTER (available IS DISTINCT FROM 't') AS booked
FROM calendar_nights
GROUP BY ALL
