-- The stored reserved flag of every room.
SELECT DISTINCT room_number, is_reserved FROM rooms
