SELECT city, snapshot, count(*) AS occurrences, strftime(snapshot, '%Y-%m') || '-calendar' AS name
FROM calendar_nights
GROUP BY city, snapshot
