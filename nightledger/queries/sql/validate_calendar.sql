-- uses: priced_rows, missing_tokens
SELECT *
FROM (SELECT city, snapshot, listing_id, date, available, price,
             concat_ws(',',
                 CASE WHEN listing_id IS NULL THEN 'no_listing_id' END,
                 CASE WHEN date IS NULL THEN 'no_date' END,
                 CASE WHEN coalesce(available, '') NOT IN ('t', 'f') THEN 'bad_flag' END,
                 CASE WHEN amount IS NULL AND price NOT IN (SELECT token FROM missing_tokens)
                      THEN 'bad_price' END) AS reasons
      FROM priced_rows)
WHERE reasons <> ''
