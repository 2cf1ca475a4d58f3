-- The records of the usable listings files.
-- uses: raw_records
SELECT * FROM raw_records WHERE kind = 'listings' AND usable
