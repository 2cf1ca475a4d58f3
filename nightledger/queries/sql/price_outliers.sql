-- uses: priced_rows
SELECT city, snapshot, listing_id, date, amount::DOUBLE AS price, middle::DOUBLE AS median_price,
       CASE WHEN amount <= 0 THEN 'not_positive'
            WHEN amount > 5 * middle THEN 'high'
            WHEN 5 * amount::DECIMAL(30, 3) < middle THEN 'low' END AS reason
FROM (SELECT *, median(amount::DECIMAL(30, 3)) OVER (PARTITION BY city, snapshot, listing_id)
                    AS middle
      FROM priced_rows
      WHERE listing_id IS NOT NULL AND date IS NOT NULL AND is_open AND amount IS NOT NULL)
WHERE reason IS NOT NULL
