-- uses: priced_rows
SELECT city, snapshot, count(*) AS listings,
       if(count(DISTINCT capacity) > 1, regr_slope(ln(price), ln(capacity)), NULL) AS slope,
       if(count(DISTINCT capacity) > 1, regr_intercept(ln(price), ln(capacity)), NULL) AS intercept
FROM (SELECT city, snapshot, listing_id AS id, median(amount::DOUBLE) AS price
      FROM priced_rows
      WHERE is_open AND amount > 0
      GROUP BY ALL)
JOIN (SELECT city, snapshot, id, max(accommodates) AS capacity
      FROM listing_snapshots
      GROUP BY ALL) USING (city, snapshot, id)
WHERE capacity >= 1
GROUP BY city, snapshot
