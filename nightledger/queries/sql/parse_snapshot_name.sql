SELECT path, try_cast(name.month || '-01' AS DATE) AS snapshot, nullif(name.kind, '') AS kind
FROM (SELECT path,
             regexp_extract(regexp_replace(path, '(^|/)0000-[^/]*$', ''),
                            '(?:^|/)(\d{4}-(?:0[1-9]|1[0-2]))-([a-z]+)\.csv\.gz$',
                            ['month', 'kind']) AS name
      FROM landed_files)
