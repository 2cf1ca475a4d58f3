-- uses: publish_city_catalogs
SELECT city, destination, arg_min(url, ordinal) AS url, arg_min(date, ordinal) AS date,
       count(DISTINCT url) AS candidates
FROM (SELECT *, regexp_replace(file, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS name,
             city || '/' || strftime(date, '%Y-%m') || '-' || name AS destination
      FROM publish_city_catalogs)
WHERE name <> '' AND destination NOT IN (SELECT path FROM landed_files)
GROUP BY city, destination
