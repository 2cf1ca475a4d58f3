-- uses: nights, change_dates
WITH RECURSIVE links AS (
    SELECT DISTINCT city, a.listing_id, b.listing_id AS other
    FROM change_dates a JOIN change_dates b USING (city, snapshot, dates)
), reachable AS (
    SELECT DISTINCT city, listing_id, listing_id AS other FROM nights
    UNION
    SELECT r.city, r.listing_id, l.other
    FROM reachable r JOIN links l ON l.city = r.city AND l.listing_id = r.other
)
SELECT city, listing_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
