SELECT page_id, fetched_at, generate_subscripts(tables, 1)::INT AS table_no,
       regexp_extract(unnest(tables), '(?i)\bclass=("[^"]*"|''[^'']*'')', 1)[34:-2]
           .replace('&#x27;', '''').replace('&quot;', '"').replace('&amp;', '&') AS city,
       unnest(tables) AS markup
FROM (SELECT page_id, fetched_at,
             regexp_extract_all(
                 regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
                 '(?is)(<table\b[^>]*\bclass=["'']'
                     || '(?-i:table table-hover table-striped ).*?)</table',
                 1) AS tables
      FROM index_pages)
