-- Rooms never linked to a stay, and whether any of their rows is flagged reserved.
SELECT room_number, bool_or(coalesce(is_reserved = 1, false)) AS flagged
FROM rooms
WHERE room_number NOT IN (SELECT room_id FROM reservation_rooms)
GROUP BY room_number
