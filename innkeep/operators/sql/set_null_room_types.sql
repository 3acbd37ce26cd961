-- Rooms whose type would be set to null by deleting types named over 20 characters.
SELECT r.room_number, r.room_type_id AS old_type_id, NULL::BIGINT AS room_type_id,
       true AS violates_not_null
FROM (SELECT DISTINCT * FROM rooms) r
WHERE r.room_type_id IN (SELECT type_id FROM room_types WHERE length(name) > 20)
