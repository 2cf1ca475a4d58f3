-- uses: availability_counts, price_stats
SELECT * FROM availability_counts LEFT JOIN price_stats USING (city, snapshot, date)
