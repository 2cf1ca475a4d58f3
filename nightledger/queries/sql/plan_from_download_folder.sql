-- uses: fetchable_entries, manifest_destination
SELECT destination, if(count(*) > 1, 'both', min(wanted_by)) AS source,
       if(count(path) > 0, 'skip', 'fetch') AS action, max(strlen(body)) AS length
FROM (SELECT destination, 'catalog' AS wanted_by FROM fetchable_entries
      UNION
      SELECT destination, 'manifest' FROM manifest_destination WHERE destination IS NOT NULL)
LEFT JOIN snapshot_files ON path = destination
GROUP BY destination
