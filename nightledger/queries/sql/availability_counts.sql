-- uses: availability_with_sold_out
SELECT * EXCLUDE (sold_out) FROM availability_with_sold_out WHERE NOT sold_out
