-- Rooms with is_reserved set to 1 where a reservation-room link names them.
SELECT r.room_number, r.floor, r.cost,
       CASE WHEN r.room_number IN (SELECT room_id FROM reservation_rooms) THEN 1 ELSE r.is_reserved END AS is_reserved,
       r.description, r.room_type_id
FROM (SELECT DISTINCT * FROM rooms) r
