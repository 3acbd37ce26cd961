-- Each room with the name of its type.
SELECT DISTINCT r.room_number, rt.name
FROM (SELECT DISTINCT * FROM rooms) r
JOIN (SELECT DISTINCT * FROM room_types) rt ON r.room_type_id = rt.type_id
