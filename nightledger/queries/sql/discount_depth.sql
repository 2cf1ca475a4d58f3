-- uses: priced_rows, amounts
SELECT city, date_diff('month', snapshot, stay_month)::INT AS lead_months, count(*) AS nights,
       count(*) FILTER (a.amount < r.amount) AS discounted,
       avg(1 - a.amount / r.amount) FILTER (a.amount < r.amount) AS mean_discount
FROM priced_rows r JOIN amounts a ON a.price = r.adjusted_price
WHERE is_open AND date IS NOT NULL AND r.amount > 0 AND a.amount > 0
GROUP BY ALL
