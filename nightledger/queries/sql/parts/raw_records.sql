-- The records of the raw files, with typed cells.
-- uses: raw_files, missing_tokens
SELECT city, snapshot, kind, usable,
       max(whole) FILTER (field = 'id') AS id,
       max(whole) FILTER (field = 'listing_id') AS listing_id,
       try_cast(max(whole) FILTER (field = 'accommodates') AS INT) AS accommodates,
       max(try_cast(cell AS DATE))
           FILTER (field = 'date' AND regexp_full_match(cell, '\d{4}-\d\d-\d\d')) AS date,
       max(cell) FILTER (field = 'available') AS available,
       max(cell) FILTER (field = 'price') AS price,
       max(cell) FILTER (field = 'host_response_rate') AS host_response_rate,
       max(cell) FILTER (field = 'review_scores_rating') AS review_scores_rating,
       max(cell) FILTER (field = 'room_type') AS room_type,
       max(cell) FILTER (field = 'neighbourhood') AS neighbourhood,
       max(cell) FILTER (field = 'description') AS description
FROM (SELECT *, CASE WHEN raw NOT IN (SELECT token FROM missing_tokens) THEN raw END AS cell,
             CASE WHEN field IN ('id', 'listing_id', 'accommodates')
                  THEN try_cast(replace(raw, ',', '') AS DECIMAL(38, 10)) END AS number,
             CASE WHEN number = floor(number) THEN try_cast(number AS BIGINT) END AS whole
      FROM (SELECT city, snapshot, kind, usable, record_no,
                   unnest(header) AS field, unnest(record) AS raw
            FROM (SELECT city, snapshot, kind, len(missing) = 0 AS usable, header,
                         unnest(records) AS record,
                         generate_subscripts(records, 1) AS record_no
                  FROM raw_files)))
GROUP BY city, snapshot, kind, usable, record_no
