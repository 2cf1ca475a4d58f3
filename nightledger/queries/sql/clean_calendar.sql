-- uses: priced_rows
SELECT city, snapshot, listing_id, date, is_open AS is_available, amount AS price FROM priced_rows
