SELECT city, snapshot,
       date_diff('month', lag(snapshot) OVER (PARTITION BY city ORDER BY snapshot), snapshot)::INT
           - 1 AS skipped_months
FROM (SELECT DISTINCT city, snapshot FROM calendar_nights)
