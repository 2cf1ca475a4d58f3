-- The calendar as a first and a second run see it, told apart by a digit before the city.
SELECT * REPLACE ('1' || city AS city) FROM calendar_nights
WHERE landed_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
UNION ALL
SELECT * REPLACE ('2' || city AS city) FROM calendar_nights
