-- Guest 1's stays with their rooms; a total repeats for each room.
SELECT DISTINCT r.reservation_id, rr.room_id, round(r.total, 0)::DECIMAL(18,0) AS total
FROM reservations r JOIN reservation_rooms rr ON r.reservation_id = rr.reservation_id
WHERE r.customer_id = 1
