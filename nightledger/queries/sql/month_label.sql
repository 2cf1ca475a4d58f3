SELECT date, count(*) AS occurrences, strftime(date, '%Y-%-m') AS label
FROM calendar_nights
GROUP BY date
