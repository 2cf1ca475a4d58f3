-- uses: with_vintage
SELECT * FROM with_vintage WHERE stay_month < vintage + INTERVAL 12 MONTH
