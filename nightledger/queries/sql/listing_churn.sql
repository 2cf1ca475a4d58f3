SELECT city, snapshot, len(ids) AS listings, len(list_intersect(ids, previous)) AS kept,
       listings - len(list_intersect(ids, earlier)) AS added, listings - kept - added AS returned,
       len(previous) - kept AS lost
FROM (SELECT *, coalesce(lag(ids) OVER w, []) AS previous,
             coalesce(flatten(list(ids) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
                      []) AS earlier
      FROM (SELECT city, snapshot, list(DISTINCT id) AS ids
            FROM listing_snapshots
            WHERE id IS NOT NULL
            GROUP BY ALL)
      WINDOW w AS (PARTITION BY city ORDER BY snapshot))
