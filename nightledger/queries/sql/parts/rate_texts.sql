-- Each rate text that is not missing, read as a plain number and as a percentage.
-- uses: listing_rows, missing_tokens
SELECT cell,
       max(number) FILTER (form = 'plain') AS plain,
       max(number) FILTER (form = 'percent') / 100 AS percentage
FROM (SELECT cell, form,
             try_cast(regexp_extract(
                 replace(if(form = 'plain', cell, trim(cell, '%')), ',', ''),
                 '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
             ) AS DOUBLE) AS number
      FROM (SELECT cell, unnest(['plain', 'percent']) AS form
            FROM (SELECT host_response_rate AS cell FROM listing_rows
                  UNION SELECT review_scores_rating FROM listing_rows)
            WHERE cell NOT IN (SELECT token FROM missing_tokens)))
GROUP BY cell
