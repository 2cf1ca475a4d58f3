-- uses: newest_rows
SELECT CASE grouping(city, stay_year, stay_month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'city' ELSE 'all' END AS level,
       city, stay_year, stay_month, count(*) AS total, count(*) FILTER (NOT is_open) AS booked,
       booked / total AS booked_share
FROM (SELECT city, year(date)::INT AS stay_year, month(date)::INT AS stay_month, is_open
      FROM newest_rows)
GROUP BY ROLLUP (city, stay_year, stay_month)
HAVING count(*) > 0
