-- uses: vintage_gaps
SELECT city, month::DATE AS vintage, NOT list_contains(seen, month::DATE) AS skipped
FROM (SELECT city, list(vintage) AS seen,
             unnest(generate_series(min(vintage), max(vintage), INTERVAL 1 MONTH)) AS month
      FROM vintage_gaps
      GROUP BY city)
