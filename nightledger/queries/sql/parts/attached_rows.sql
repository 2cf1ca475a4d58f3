-- Calendar rows, repeated once per qualifying listing row.
-- uses: priced_rows, rated_listings
SELECT c.*, l.city IS NOT NULL AS qualified, l.accommodates
FROM priced_rows c
LEFT JOIN (SELECT * FROM rated_listings WHERE qualifies) l
  ON l.city = c.city AND l.snapshot = c.snapshot AND l.id IS NOT DISTINCT FROM c.listing_id
