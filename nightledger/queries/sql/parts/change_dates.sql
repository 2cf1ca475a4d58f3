-- The dates on which a listing changes state, for listings that have at least six.
-- uses: nights
SELECT n.city, n.snapshot, n.listing_id, list(n.date ORDER BY n.date) AS dates
FROM nights n
JOIN nights eve ON eve.city = n.city AND eve.snapshot = n.snapshot
               AND eve.listing_id = n.listing_id AND eve.date = n.date - 1
WHERE eve.is_open <> n.is_open
GROUP BY ALL
HAVING count(*) >= 6
