-- uses: limit_horizon
SELECT city, snapshot, vintage, stay_month, booked FROM limit_horizon
