-- Requests with a date inside a stored stay of the requested room, ends included.
WITH st AS (SELECT DISTINCT rr.room_id, r.reservation_id, r.arrival, r.departure
            FROM (SELECT DISTINCT * FROM reservations) r
            JOIN reservation_rooms rr ON rr.reservation_id = r.reservation_id)
SELECT b.request_id, b.room_number, count(DISTINCT st.reservation_id)::BIGINT AS conflicting_stays
FROM booking_requests b JOIN st ON st.room_id = b.room_number
WHERE (b.arrival BETWEEN st.arrival AND st.departure)
   OR (b.departure BETWEEN st.arrival AND st.departure)
GROUP BY b.request_id, b.room_number
