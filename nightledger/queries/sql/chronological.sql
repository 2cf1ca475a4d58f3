-- uses: availability_counts
SELECT * FROM availability_counts ORDER BY city, snapshot, date
