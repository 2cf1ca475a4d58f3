-- uses: rated_listings
SELECT city, snapshot, id AS listing_id, accommodates, response_value AS host_response_rate,
       rating_value AS review_scores_rating
FROM rated_listings
