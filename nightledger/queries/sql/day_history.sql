-- uses: all_summaries
SELECT *, min(date) OVER (PARTITION BY city, snapshot) AS calendar_file_date
FROM all_summaries
QUALIFY month(date) = 12 AND day(date) = 31
