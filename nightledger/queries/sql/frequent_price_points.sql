-- uses: priced_rows
SELECT city, amount AS price, count(*) AS nights,
       sum(count(*)) OVER (PARTITION BY city)::BIGINT AS city_nights
FROM priced_rows
WHERE is_open AND amount IS NOT NULL
GROUP BY city, amount
QUALIFY nights * 100 >= city_nights
