-- uses: summaries_from_files
SELECT s.*, min(date) OVER (PARTITION BY city, snapshot) AS calendar_file_date,
       if(greatest(l.landed_at, c.landed_at) < TIMESTAMPTZ '2024-01-01 00:00:00+00',
          'reused', 'built') AS origin
FROM summaries_from_files s
JOIN snapshot_files l ON l.path = city || '/' || left(snapshot::VARCHAR, 7) || '-listings.csv.gz'
JOIN snapshot_files c ON c.path = city || '/' || left(snapshot::VARCHAR, 7) || '-calendar.csv.gz'
QUALIFY month(date) = 6 AND day(date) = 1
