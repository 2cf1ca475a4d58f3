-- uses: kept_vintages, fill_vintages
SELECT city, strftime(stay_month, '%Y-%-m') AS year_month,
       strftime(v.vintage, '%Y-%-m') AS vintage,
       dense_rank() OVER (PARTITION BY city ORDER BY stay_month)::INT AS row_no,
       dense_rank() OVER (PARTITION BY city ORDER BY v.vintage)::INT AS column_no, booked
FROM (SELECT DISTINCT city, stay_month FROM kept_vintages)
JOIN fill_vintages v USING (city)
LEFT JOIN kept_vintages USING (city, stay_month, vintage)
