-- uses: night_pairs, snapshot_steps
SELECT *, 100 * product(coalesce(link, 1)) OVER (PARTITION BY city ORDER BY snapshot) AS price_index
FROM (SELECT city, snapshot, count(price / previous_price) AS matched,
             geomean(price / previous_price) AS link
      FROM snapshot_steps LEFT JOIN night_pairs USING (city, snapshot)
      GROUP BY city, snapshot)
