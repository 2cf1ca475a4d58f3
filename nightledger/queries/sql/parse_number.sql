-- uses: listing_rows, rate_texts
SELECT review_scores_rating, count(*) AS occurrences, plain AS number
FROM listing_rows LEFT JOIN rate_texts ON cell = review_scores_rating
GROUP BY ALL
