-- Pairs of stays on the same room with overlapping closed date ranges.
WITH st AS (SELECT DISTINCT rr.room_id, r.reservation_id, r.arrival, r.departure
            FROM reservations r JOIN reservation_rooms rr ON rr.reservation_id = r.reservation_id
            WHERE r.arrival IS NOT NULL AND r.departure IS NOT NULL)
SELECT DISTINCT a.room_id, a.reservation_id AS reservation_id_1, b.reservation_id AS reservation_id_2
FROM st a JOIN st b ON a.room_id = b.room_id AND a.reservation_id < b.reservation_id
WHERE a.arrival <= b.departure AND b.arrival <= a.departure
