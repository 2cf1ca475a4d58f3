-- The listings and calendar files, split into a header and records of cells.
SELECT *, list_sort(list_filter(required, lambda name: NOT list_contains(header, name))) AS missing
FROM (SELECT city, snapshot, kind, coalesce(lines[1], []) AS header, lines[2:] AS records,
             if(kind = 'listings',
                ['id', 'accommodates', 'host_response_rate', 'review_scores_rating'],
                ['listing_id', 'date', 'available', 'price']) AS required
      FROM (SELECT split_part(path, '/', 1) AS city,
                   try_cast(split_part(path, '/', 2)[1:7] || '-01' AS DATE) AS snapshot,
                   split_part(path, '/', 2)[9:-8] AS kind,
                   list_transform(
                       regexp_extract_all(ltrim(body, chr(65279)), '("[^"]*"|[^"\r\n])+'),
                       lambda line: list_transform(
                           regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
                           lambda cell: if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell))
                   ) AS lines
            FROM snapshot_files
            WHERE regexp_full_match(
                      path, '[^/]+/\d{4}-(0[1-9]|1[0-2])-(listings|calendar)\.csv\.gz')
              AND path NOT LIKE '%/0000-%'))
