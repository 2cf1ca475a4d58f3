-- What each of two runs would compute, and whether the first one stored the snapshot.
-- swaps: calendar_rows for calendar_by_run
-- swaps: listing_rows for listings_by_run
-- uses: all_summaries
SELECT s.* REPLACE (s.city[2:] AS city), s.city[1]::INT AS run,
       bool_or(s.city[1] = '1') OVER (PARTITION BY s.city[2:], snapshot) AS stored_first
FROM all_summaries s
