-- uses: offered_rows
SELECT city, snapshot, date, min(amount)::DOUBLE AS min_price, max(amount)::DOUBLE AS max_price,
       avg(amount) AS mean_price, stddev_samp(amount) AS std_price,
       sum(coalesce(accommodates, 0))::BIGINT AS total_accommodates
FROM offered_rows
WHERE above_mean
GROUP BY ALL
