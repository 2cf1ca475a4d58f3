-- uses: monthly_totals
SELECT *, min(stay_month) OVER (PARTITION BY city, snapshot) AS vintage FROM monthly_totals
