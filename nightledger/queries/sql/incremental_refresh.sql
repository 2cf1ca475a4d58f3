-- uses: summaries_from_files
SELECT * FROM summaries_from_files
