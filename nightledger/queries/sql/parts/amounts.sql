-- The amount of each price text.
-- uses: calendar_rows
SELECT price,
       CASE WHEN regexp_full_match(numeral, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(numeral AS DECIMAL(18, 2)) END AS amount
FROM (SELECT price,
             regexp_replace(replace(regexp_replace(price, '^[\s\v\x85\pZ]*\$*', ''), ',', ''),
                            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS numeral
      FROM (SELECT price FROM calendar_rows UNION SELECT adjusted_price FROM calendar_nights))
