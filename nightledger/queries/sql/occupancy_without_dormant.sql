-- uses: nights
SELECT city, snapshot, stay_month, count(*) AS nights, count(*) FILTER (NOT is_open) AS booked,
       count(*) FILTER (NOT active) AS dormant_nights, avg((NOT is_open)::INT) AS booked_share,
       avg((NOT is_open)::INT) FILTER (active) AS active_share
FROM (SELECT *, bool_or(is_open) OVER (PARTITION BY city, snapshot, listing_id) AS active
      FROM nights)
GROUP BY ALL
