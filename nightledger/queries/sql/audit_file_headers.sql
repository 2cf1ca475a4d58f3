-- uses: raw_files
SELECT *, header <> lag(header) OVER (PARTITION BY city, kind ORDER BY snapshot) AS changed
FROM (SELECT city, snapshot, kind, coalesce(array_to_string(header, ','), '') AS header,
             coalesce(array_to_string(missing, ','), '') AS missing_fields, len(records) AS records
      FROM raw_files)
