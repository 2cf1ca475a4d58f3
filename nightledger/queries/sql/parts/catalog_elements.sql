-- The elements of the well-formed catalogs.
SELECT *, CASE WHEN regexp_full_match(entry ->> 'date', '\d{4}-\d\d-\d\d')
               THEN try_cast(entry ->> 'date' AS DATE) END AS date
FROM (SELECT city, generate_subscripts(entries, 1)::INT AS ordinal, unnest(entries) AS entry
      FROM (SELECT city, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS entries
            FROM city_catalogs))
