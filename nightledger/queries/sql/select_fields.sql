SELECT city, snapshot, id, room_type, neighbourhood, description FROM listing_snapshots
