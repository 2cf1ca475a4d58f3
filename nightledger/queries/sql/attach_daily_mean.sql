-- uses: offered_rows
SELECT city, snapshot, date, listing_id, amount::DOUBLE AS price, day_mean, above_mean
FROM offered_rows
