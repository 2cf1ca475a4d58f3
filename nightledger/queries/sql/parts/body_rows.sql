-- The body rows of the city tables. Only the commonest entities are decoded here.
-- uses: city_tables
SELECT page_id, fetched_at, table_no, city, row_no,
       texts[1] AS date_text, texts[2] AS url, texts[3] AS file
FROM (SELECT *, regexp_extract_all(row_html, '(?is)<td\b[^>]*>(.*?)</td>', 1) AS cells,
             list_transform(
                 [regexp_extract(cells[1], '^(?:<[^>]*>)*([^<]+)', 1),
                  regexp_extract(cells[3], '(?i)<a\b[^>]*\bhref=("[^"]*"|''[^'']*'')', 1)[2:-2],
                  regexp_extract(cells[3], '^(?:<[^>]*>)*([^<]+)', 1)],
                 lambda text: nullif(text, '')
                     .replace('&nbsp;', chr(160)).replace('&#x27;', '''')
                     .replace('&quot;', '"').replace('&amp;', '&')
             ) AS texts
      FROM (SELECT page_id, fetched_at, table_no, city,
                   unnest(body) AS row_html, generate_subscripts(body, 1) AS row_no
            FROM (SELECT *, regexp_extract_all(regexp_extract(markup, '(?is)<tbody.*</tbody>'),
                                               '(?is)<tr\b.*?</tr>') AS body
                  FROM city_tables)))
