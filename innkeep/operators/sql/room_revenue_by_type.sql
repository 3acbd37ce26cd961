-- Stored stay revenue per room type, each stay once per room it occupies.
SELECT rt.type_id, rt.name AS type_name, count(*)::BIGINT AS stays,
       sum(round(r.total, 0)::DECIMAL(18,0))::DECIMAL(38,0) AS revenue
FROM (SELECT DISTINCT * FROM reservation_rooms) rr
JOIN (SELECT DISTINCT * FROM reservations) r ON rr.reservation_id = r.reservation_id
JOIN (SELECT DISTINCT room_number, room_type_id FROM rooms) rm ON rr.room_id = rm.room_number
JOIN (SELECT DISTINCT * FROM room_types) rt ON rm.room_type_id = rt.type_id
GROUP BY rt.type_id, rt.name
