-- The calendar that the statements read.
SELECT * FROM calendar_nights
