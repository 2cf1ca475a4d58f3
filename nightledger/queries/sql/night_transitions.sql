-- uses: night_pairs
SELECT city, snapshot, previous_snapshot, stay_month,
       count(*) FILTER (was_open AND NOT is_open) AS newly_booked,
       count(*) FILTER (NOT was_open AND is_open) AS released,
       count(*) FILTER (was_open AND is_open) AS still_open,
       count(*) FILTER (NOT was_open AND NOT is_open) AS still_booked
FROM night_pairs
GROUP BY ALL
