-- uses: priced_rows
SELECT city, snapshot, stay_month, neighbourhood, room_type, count(*) AS total,
       count(*) FILTER (is_open) AS available, count(*) FILTER (NOT is_open) AS booked,
       avg(amount) FILTER (is_open) AS mean_price
FROM priced_rows
LEFT JOIN (SELECT city, snapshot, id AS listing_id, neighbourhood, room_type
           FROM listing_snapshots
           QUALIFY row_number() OVER (
               PARTITION BY city, snapshot, id
               ORDER BY landed_at DESC, neighbourhood NULLS LAST, room_type NULLS LAST) = 1)
  USING (city, snapshot, listing_id)
WHERE date IS NOT NULL
GROUP BY ALL
