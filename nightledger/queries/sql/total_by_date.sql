-- uses: daily_rows
SELECT city, snapshot, date, total FROM daily_rows
