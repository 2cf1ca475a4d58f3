-- uses: attached_rows
SELECT city, snapshot, listing_id, date, available, amount::DOUBLE AS price, qualified, accommodates
FROM attached_rows
