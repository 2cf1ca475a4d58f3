-- uses: normalize_listings
SELECT * FROM normalize_listings WHERE host_response_rate >= 0.85 AND review_scores_rating >= 0.85
