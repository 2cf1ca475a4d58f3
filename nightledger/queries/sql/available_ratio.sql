SELECT city, snapshot, count(*) FILTER (available = 't') / count(*) AS available_ratio
FROM calendar_nights
GROUP BY ALL
