-- Listing rows with their two rate values.
-- uses: listing_rows, rate_texts
SELECT *, coalesce(response_value >= 0.85 AND rating_value >= 0.85, false) AS qualifies
FROM (SELECT l.*, r.cell IS NOT NULL AS has_response, s.cell IS NOT NULL AS has_rating,
             if(count(r.cell) OVER w = count(r.plain) OVER w, r.plain, r.percentage)
                 AS response_value,
             if(count(s.cell) OVER w = count(s.plain) OVER w, s.plain, s.percentage)
                 AS rating_value
      FROM listing_rows l
      LEFT JOIN rate_texts r ON r.cell = l.host_response_rate
      LEFT JOIN rate_texts s ON s.cell = l.review_scores_rating
      WINDOW w AS (PARTITION BY city, snapshot))
