-- uses: landed_snapshot_files
SELECT city, snapshot, max(landed_at) FILTER (kind = 'listings') AS listings_at,
       max(landed_at) FILTER (kind = 'calendar') AS calendar_at, max(landed_at) AS ready_at
FROM landed_snapshot_files
WHERE length > 0 AND kind IN ('listings', 'calendar')
GROUP BY ALL
HAVING count(*) = 2
