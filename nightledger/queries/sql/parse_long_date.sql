-- uses: dated_rows
SELECT date_text, count(*) AS occurrences,
       CASE WHEN regexp_full_match(date_text, '\d\d? [A-Za-z]+, \d{4}')
            THEN try_strptime(date_text, '%d %B, %Y')::DATE END AS date
FROM dated_rows
GROUP BY date_text
