SELECT city, snapshot, listing_id, date, available, price
FROM calendar_nights
WHERE available = 't'
