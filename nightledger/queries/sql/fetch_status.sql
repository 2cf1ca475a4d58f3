-- uses: reconcile_manifest
SELECT region, result, count(*) AS occurrences FROM reconcile_manifest GROUP BY ALL
