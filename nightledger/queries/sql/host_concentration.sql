SELECT city, snapshot, count(*) AS listings, count(DISTINCT host_id) AS hosts,
       max(portfolio) AS largest_portfolio, avg((portfolio > 1)::INT) AS multi_listing_share,
       avg(portfolio) / count(*) AS herfindahl
FROM (SELECT *, count(*) OVER (PARTITION BY city, snapshot, host_id) AS portfolio
      FROM (SELECT * FROM listing_snapshots
            QUALIFY row_number() OVER (
                PARTITION BY city, snapshot, id ORDER BY landed_at DESC, host_id NULLS LAST) = 1)
      WHERE id IS NOT NULL AND host_id IS NOT NULL)
GROUP BY ALL
