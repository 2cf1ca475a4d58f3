-- uses: night_pairs
SELECT city, snapshot, listing_id, previous_snapshot,
       count(*) FILTER (price > previous_price) AS raised,
       count(*) FILTER (price < previous_price) AS cut,
       count(*) FILTER (price = previous_price) AS unchanged,
       sum(price) / sum(previous_price) AS price_ratio
FROM night_pairs
WHERE price IS NOT NULL AND previous_price IS NOT NULL
GROUP BY ALL
