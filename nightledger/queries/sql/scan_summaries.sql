-- uses: all_summaries
SELECT * FROM all_summaries
