-- The nights that are also in the city's previous snapshot.
-- uses: nights, snapshot_steps
SELECT n.*, s.previous_snapshot, p.is_open AS was_open, p.price AS previous_price
FROM nights n
JOIN snapshot_steps s USING (city, snapshot)
JOIN nights p ON p.city = n.city AND p.snapshot = s.previous_snapshot
             AND p.listing_id = n.listing_id AND p.date = n.date
