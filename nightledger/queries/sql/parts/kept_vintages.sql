-- The vintage rows of the latest snapshot of each vintage.
-- uses: booking_vintages
SELECT *, date_diff('month', vintage, stay_month)::INT AS lead_months
FROM booking_vintages
QUALIFY snapshot = max(snapshot) OVER (PARTITION BY city, vintage)
