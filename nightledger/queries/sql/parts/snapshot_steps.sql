-- Each snapshot that has nights, with its city's previous one.
-- uses: nights
SELECT *, lag(snapshot) OVER (PARTITION BY city ORDER BY snapshot) AS previous_snapshot
FROM (SELECT DISTINCT city, snapshot FROM nights)
