-- uses: rated_listings
SELECT city, id AS listing_id, min(snapshot) AS valid_from,
       last(next_snapshot ORDER BY snapshot) AS valid_to, count(*) AS snapshots,
       accommodates, qualified
FROM (SELECT *, place - row_number() OVER (
                    PARTITION BY city, id, accommodates, qualified ORDER BY snapshot) AS period
      FROM (SELECT city, snapshot, id, max(accommodates) AS accommodates,
                   bool_or(qualifies) AS qualified
            FROM rated_listings
            WHERE id IS NOT NULL
            GROUP BY ALL)
      JOIN (SELECT *, row_number() OVER w AS place, lead(snapshot) OVER w AS next_snapshot
            FROM (SELECT DISTINCT city, snapshot FROM rated_listings)
            WINDOW w AS (PARTITION BY city ORDER BY snapshot)) USING (city, snapshot))
GROUP BY city, id, accommodates, qualified, period
