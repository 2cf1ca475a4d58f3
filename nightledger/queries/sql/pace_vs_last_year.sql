-- uses: booking_vintages
SELECT v.city, v.snapshot, v.stay_month,
       date_diff('month', v.snapshot, v.stay_month)::INT AS lead_months, v.booked,
       p.booked AS booked_last_year, v.booked / nullif(p.booked, 0) AS pace
FROM booking_vintages v
LEFT JOIN booking_vintages p
  ON p.city = v.city AND p.snapshot = v.snapshot - INTERVAL 1 YEAR
 AND p.stay_month = v.stay_month - INTERVAL 1 YEAR
