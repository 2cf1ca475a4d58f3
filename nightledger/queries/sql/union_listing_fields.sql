-- uses: raw_records
SELECT city, snapshot, id, room_type, neighbourhood, description
FROM raw_records
WHERE kind = 'listings'
