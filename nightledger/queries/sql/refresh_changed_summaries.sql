-- uses: summaries_by_run
SELECT s.* EXCLUDE (run, stored_first),
       CASE WHEN t.city IS NULL THEN 'kept' WHEN stored_first THEN 'replaced' ELSE 'added' END
           AS action
FROM summaries_by_run s
LEFT JOIN (SELECT DISTINCT city, snapshot
           FROM (SELECT city, snapshot, landed_at FROM calendar_nights
                 UNION SELECT city, snapshot, landed_at FROM listing_snapshots)
           WHERE landed_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00') t
  ON t.city = s.city AND t.snapshot = s.snapshot
WHERE run = 2
