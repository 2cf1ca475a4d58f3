-- uses: priced_rows
SELECT price, count(*) AS occurrences, amount FROM priced_rows GROUP BY ALL
