-- uses: night_pairs
SELECT city, date_diff('month', previous_snapshot, stay_month)::INT AS lead_months,
       count(*) FILTER (was_open) AS open_nights,
       avg((NOT is_open)::INT) FILTER (was_open) AS booking_rate,
       count(*) FILTER (NOT was_open) AS booked_nights,
       avg(is_open::INT) FILTER (NOT was_open) AS release_rate
FROM night_pairs
WHERE date_diff('month', previous_snapshot, snapshot) = 1
GROUP BY ALL
