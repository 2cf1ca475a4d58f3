-- uses: monthly_totals
SELECT city, snapshot, stay_month, booked FROM monthly_totals
