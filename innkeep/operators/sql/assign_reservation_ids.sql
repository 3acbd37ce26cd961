-- Booking requests numbered densely after the largest stored reservation id.
SELECT request_id,
       ((SELECT coalesce(max(reservation_id), 0) FROM reservations)
        + row_number() OVER (ORDER BY request_id))::BIGINT AS new_id
FROM booking_requests
