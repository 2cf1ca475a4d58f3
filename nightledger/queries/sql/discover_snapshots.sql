-- uses: landed_snapshot_files
SELECT city, snapshot, count(*) AS files, sum(length)::BIGINT AS bytes,
       bool_or(kind = 'listings') AS has_listings, bool_or(kind = 'calendar') AS has_calendar,
       count(*) FILTER (kind IN ('listings', 'calendar') AND length > 0) = 2 AS complete
FROM landed_snapshot_files
GROUP BY ALL
