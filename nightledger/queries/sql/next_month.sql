SELECT city, max(snapshot) AS latest, (max(snapshot) + INTERVAL 1 MONTH)::DATE AS due,
       year(due)::INT AS year, month(due)::INT AS month, year(due) || '-' || month(due) AS label
FROM calendar_nights
GROUP BY city
