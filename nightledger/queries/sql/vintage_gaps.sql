-- uses: booking_vintages
SELECT *, date_diff('month', previous_vintage, vintage)::INT - 1 AS gap_months,
       CASE WHEN gap_months > 0 THEN strftime(previous_vintage + INTERVAL 1 MONTH, '%Y-%-m') END
           AS first_missing
FROM (SELECT city, vintage, count(DISTINCT snapshot) AS snapshots,
             lag(vintage) OVER (PARTITION BY city ORDER BY vintage) AS previous_vintage
      FROM booking_vintages
      GROUP BY city, vintage)
