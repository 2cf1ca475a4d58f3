-- uses: nights
SELECT r.*, coalesce(eve.is_open AND morrow.is_open, false) AS enclosed
FROM (SELECT city, snapshot, listing_id, min(date) AS first_date, max(date) AS last_date,
             count(*) AS nights
      FROM (SELECT *, date - row_number() OVER w::INT AS run
            FROM nights
            WHERE NOT is_open
            WINDOW w AS (PARTITION BY city, snapshot, listing_id ORDER BY date))
      GROUP BY city, snapshot, listing_id, run) r
LEFT JOIN nights eve ON eve.city = r.city AND eve.snapshot = r.snapshot
                    AND eve.listing_id = r.listing_id AND eve.date = r.first_date - 1
LEFT JOIN nights morrow ON morrow.city = r.city AND morrow.snapshot = r.snapshot
                       AND morrow.listing_id = r.listing_id AND morrow.date = r.last_date + 1
