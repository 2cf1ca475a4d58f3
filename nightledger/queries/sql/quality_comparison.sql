-- uses: priced_rows, rated_listings
SELECT city, snapshot, coalesce(verdict, 'unknown') AS tier, count(DISTINCT listing_id) AS listings,
       count(*) AS total, avg((NOT is_open)::INT) AS booked_share,
       avg(amount) FILTER (is_open) AS mean_price
FROM priced_rows
LEFT JOIN (SELECT city, snapshot, id AS listing_id,
                  if(bool_or(qualifies), 'qualified', 'failed') AS verdict
           FROM rated_listings
           GROUP BY city, snapshot, id) USING (city, snapshot, listing_id)
WHERE listing_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
