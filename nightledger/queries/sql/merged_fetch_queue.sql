-- uses: fetch_plan, reconcile_manifest
SELECT destination, url,
       CASE WHEN line_id IS NULL THEN 'catalog' WHEN ordinal IS NULL THEN 'manifest' ELSE 'both' END
           AS source,
       row_number() OVER (PARTITION BY destination ORDER BY ordinal NULLS LAST, line_id)::INT
           AS attempt
FROM (SELECT destination, url, min(ordinal) AS ordinal FROM fetch_plan GROUP BY ALL)
FULL JOIN (SELECT destination, link AS url, min(line_id) AS line_id
           FROM reconcile_manifest
           WHERE result = 'error' AND destination IS NOT NULL
           GROUP BY ALL) USING (destination, url)
