-- uses: all_summaries
SELECT * FROM all_summaries WHERE city = 'port-velmorra' AND snapshot = DATE '2024-03-01'
