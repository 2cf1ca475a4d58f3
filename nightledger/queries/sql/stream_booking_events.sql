-- uses: nights
SELECT city, listing_id, date, snapshot, lag(snapshot) OVER w AS previous_snapshot,
       if(is_open, 'released', 'booked') AS event
FROM nights
WINDOW w AS (PARTITION BY city, listing_id, date ORDER BY snapshot)
QUALIFY is_open <> lag(is_open) OVER w
