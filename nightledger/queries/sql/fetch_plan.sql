-- uses: rank_fetch_attempts
SELECT city, ordinal, url, date, destination, attempt
FROM rank_fetch_attempts
WHERE destination NOT IN (SELECT path FROM landed_files)
