-- uses: booking_vintages
SELECT v.city, v.snapshot, v.stay_month, v.booked, p.snapshot AS previous_snapshot,
       v.booked - p.booked AS pickup
FROM booking_vintages v
ASOF LEFT JOIN booking_vintages p
  ON p.city = v.city AND p.stay_month = v.stay_month AND v.snapshot > p.snapshot
