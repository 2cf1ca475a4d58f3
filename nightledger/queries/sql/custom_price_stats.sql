-- uses: offered_rows
SELECT city, snapshot, date, count(*) AS nights, count(DISTINCT amount) AS distinct_prices,
       sum(amount)::DOUBLE AS sum_price, quantile_cont(amount::DOUBLE, 0.5) AS median_price,
       quantile_cont(amount::DOUBLE, 0.9) AS p90_price
FROM offered_rows
GROUP BY ALL
