-- The listings that the statements read.
SELECT * FROM listing_snapshots
