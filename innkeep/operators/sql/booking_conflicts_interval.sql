-- Requests sharing a night with a stored stay of the requested room.
WITH st AS (SELECT DISTINCT rr.room_id, r.reservation_id, r.arrival, r.departure
            FROM (SELECT DISTINCT * FROM reservations) r
            JOIN reservation_rooms rr ON rr.reservation_id = r.reservation_id)
SELECT b.request_id, b.room_number, count(DISTINCT st.reservation_id)::BIGINT AS conflicting_stays
FROM booking_requests b JOIN st ON st.room_id = b.room_number
WHERE st.arrival < b.departure AND b.arrival < st.departure
  AND b.arrival < b.departure AND st.arrival < st.departure
GROUP BY b.request_id, b.room_number
