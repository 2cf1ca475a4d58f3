-- uses: newest_rows
SELECT city, month(date)::INT AS month_of_year, isodow(date)::INT AS weekday, count(*) AS total,
       avg((NOT is_open)::INT) AS booked_share,
       median(amount::DOUBLE) FILTER (is_open) AS median_price
FROM newest_rows
GROUP BY ALL
