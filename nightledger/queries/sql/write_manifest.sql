-- uses: reconcile_manifest
SELECT line_id, link, region, data, note
FROM reconcile_manifest
WHERE result = 'error' AND destination IS NOT NULL
