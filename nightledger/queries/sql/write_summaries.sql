-- uses: availability_counts
SELECT DISTINCT city, strftime(snapshot, '%Y-%m') || '-processed.csv' AS file_name
FROM availability_counts
