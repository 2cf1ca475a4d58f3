-- uses: booking_vintages
SELECT * FROM booking_vintages
