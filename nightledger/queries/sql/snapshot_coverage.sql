-- uses: fetchable_entries, discover_snapshots
SELECT city, snapshot, bool_or(stage = 'published') AS published,
       bool_or(stage = 'landed') AS landed, bool_or(stage = 'loaded') AS loaded,
       CASE WHEN loaded THEN 'none' WHEN landed THEN 'load' ELSE 'download' END AS next_step
FROM (SELECT city, date_trunc('month', date)::DATE AS snapshot, 'published' AS stage
      FROM fetchable_entries
      WHERE destination[length(city) + 10:] IN ('listings.csv.gz', 'calendar.csv.gz')
      GROUP BY ALL
      HAVING count(DISTINCT destination) = 2
      UNION ALL
      SELECT city, snapshot, 'landed' FROM discover_snapshots WHERE complete
      UNION ALL
      (SELECT city, snapshot, 'loaded' FROM calendar_nights
       INTERSECT SELECT city, snapshot, 'loaded' FROM listing_snapshots))
GROUP BY city, snapshot
