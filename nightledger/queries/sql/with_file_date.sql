-- uses: availability_counts
SELECT *, min(date) OVER (PARTITION BY city, snapshot) AS calendar_file_date
FROM availability_counts
