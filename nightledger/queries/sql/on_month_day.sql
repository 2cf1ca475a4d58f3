SELECT city, snapshot, date, listing_id, available, price
FROM calendar_nights
WHERE strftime(date, '%m-%d') = '12-31'
