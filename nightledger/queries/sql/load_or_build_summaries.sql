-- uses: summaries_by_run
SELECT * EXCLUDE (run, stored_first), if(stored_first, 'reused', 'built') AS origin
FROM summaries_by_run
WHERE run = 1 OR NOT stored_first
