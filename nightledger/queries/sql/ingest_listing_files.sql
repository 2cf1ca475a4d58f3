-- uses: raw_listing_rows
SELECT city, snapshot, id AS listing_id, accommodates, host_response_rate, review_scores_rating
FROM raw_listing_rows
