SELECT city, snapshot, coalesce(sum(listed), 0)::BIGINT AS listing_rows,
       coalesce(sum(scheduled), 0)::BIGINT AS calendar_rows,
       count(id) FILTER (listed IS NULL) AS orphan_listings,
       count(id) FILTER (scheduled IS NULL) AS idle_listings,
       coalesce(sum(repeated) FILTER (id IS NOT NULL), 0)::BIGINT AS repeated_nights,
       coalesce(sum(missing) FILTER (id IS NOT NULL), 0)::BIGINT AS missing_nights
FROM (SELECT city, snapshot, id, count(*) AS listed FROM listing_snapshots GROUP BY ALL)
FULL JOIN (SELECT city, snapshot, listing_id AS id, sum(copies) AS scheduled,
                  count(date) FILTER (copies > 1) AS repeated,
                  max(date) - min(date) + 1 - count(date) AS missing
           FROM (SELECT city, snapshot, listing_id, date, count(*) AS copies
                 FROM calendar_nights
                 GROUP BY ALL)
           GROUP BY ALL) USING (city, snapshot, id)
GROUP BY ALL
