-- uses: fetchable_entries
SELECT *, row_number() OVER (PARTITION BY city, destination ORDER BY ordinal)::INT AS attempt
FROM fetchable_entries
