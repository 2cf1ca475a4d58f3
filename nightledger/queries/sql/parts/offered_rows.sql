-- The counted rows that are open and priced, set against their date's mean.
-- uses: counted_rows
SELECT *, avg(amount) OVER w AS day_mean,
       amount::DECIMAL(38, 2) * count(*) OVER w >= sum(amount) OVER w AS above_mean
FROM counted_rows
WHERE is_open AND amount IS NOT NULL
WINDOW w AS (PARTITION BY city, snapshot, date)
