-- uses: catalog_elements
SELECT entry ->> 'date' AS date_text, count(*) AS occurrences, date
FROM catalog_elements
GROUP BY ALL
