-- uses: nights
SELECT city, listing_id, date, min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot,
       arg_max(is_open, snapshot) AS is_open,
       (arg_max(price, snapshot) FILTER (price IS NOT NULL))::DOUBLE AS last_price
FROM nights
GROUP BY ALL
