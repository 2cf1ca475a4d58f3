-- Calendar rows with their state, amount and stay month.
-- uses: calendar_rows, amounts
SELECT c.*, c.available IS NOT DISTINCT FROM 't' AS is_open, a.amount,
       date_trunc('month', c.date)::DATE AS stay_month
FROM calendar_rows c LEFT JOIN amounts a USING (price)
