-- uses: change_dates
SELECT city, snapshot, a.listing_id AS listing_a, b.listing_id AS listing_b,
       len(list_intersect(a.dates, b.dates)) / list_unique(a.dates || b.dates) AS similarity
FROM change_dates a JOIN change_dates b USING (city, snapshot)
WHERE a.listing_id < b.listing_id AND similarity >= 0.8
