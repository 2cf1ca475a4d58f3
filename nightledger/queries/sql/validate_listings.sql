-- uses: rated_listings
SELECT city, snapshot, id, accommodates, host_response_rate, review_scores_rating,
       concat_ws(',',
           CASE WHEN id IS NULL THEN 'no_id'
                WHEN count(*) OVER (PARTITION BY city, snapshot, id) > 1 THEN 'repeated_id' END,
           CASE WHEN accommodates IS NULL OR accommodates < 1 THEN 'no_capacity' END,
           CASE WHEN has_response AND response_value IS NULL THEN 'bad_response_rate' END,
           CASE WHEN has_rating AND rating_value IS NULL THEN 'bad_rating' END) AS reasons
FROM rated_listings
QUALIFY reasons <> ''
