-- uses: rated_listings
SELECT host_response_rate, response_value, count(*) AS occurrences FROM rated_listings GROUP BY ALL
