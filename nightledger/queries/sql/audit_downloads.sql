-- uses: fetchable_entries, manifest_destination
SELECT path, length, destination IS NULL AS is_unlisted, length = 0 AS is_empty
FROM landed_files
LEFT JOIN (SELECT destination FROM fetchable_entries
           UNION SELECT destination FROM manifest_destination) ON destination = path
WHERE is_unlisted OR is_empty
