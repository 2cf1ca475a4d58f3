-- One row per snapshot, listing and date.
-- uses: priced_rows
SELECT city, snapshot, listing_id, date, stay_month, bool_or(is_open) AS is_open,
       min(amount) FILTER (is_open AND amount > 0) AS price
FROM priced_rows
WHERE listing_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
