-- uses: fetchable_entries
SELECT city, count(*) AS expected, count(path) AS landed,
       median(timezone('UTC', landed_at)::DATE - released) AS median_lag,
       max(timezone('UTC', landed_at)::DATE - released)::INT AS max_lag
FROM (SELECT city, destination, min(date) AS released FROM fetchable_entries GROUP BY ALL)
LEFT JOIN landed_files ON path = destination
GROUP BY city
