SELECT city, id AS listing_id, snapshot,
       min(snapshot) OVER (PARTITION BY city, id) AS first_snapshot,
       accommodates, host_response_rate, review_scores_rating
FROM listing_snapshots
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city, id
    ORDER BY snapshot DESC, landed_at DESC, accommodates DESC NULLS LAST,
             host_response_rate DESC NULLS LAST, review_scores_rating DESC NULLS LAST) = 1
