-- uses: catalog_elements
SELECT city, ordinal, entry ->> 'url' AS url, date, entry ->> 'city' AS entry_city,
       entry ->> 'file' AS file,
       city || '/' || strftime(date, '%Y-%m') || '-'
           || nullif(regexp_replace(file, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
           AS destination
FROM catalog_elements
