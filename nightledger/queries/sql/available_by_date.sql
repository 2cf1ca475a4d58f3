-- uses: daily_rows
SELECT city, snapshot, date, total - booked AS available FROM daily_rows WHERE booked < total
