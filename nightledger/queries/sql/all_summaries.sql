-- uses: availability_counts, above_mean_price_stats
SELECT city, snapshot, date, available, total, available_ratio,
       min_price, max_price, mean_price, std_price, total_accommodates, booked
FROM availability_counts LEFT JOIN above_mean_price_stats USING (city, snapshot, date)
