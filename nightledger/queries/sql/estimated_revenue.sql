-- uses: nights, latest_night_state
SELECT city, listing_id, date_trunc('month', date)::DATE AS stay_month, count(*) AS sold_nights,
       count(last_price) AS priced_nights, coalesce(sum(last_price), 0) AS revenue,
       avg(last_price) AS average_rate
FROM latest_night_state
SEMI JOIN (SELECT * FROM nights WHERE is_open) USING (city, listing_id, date)
WHERE NOT is_open
GROUP BY ALL
