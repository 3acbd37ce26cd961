-- Outcome of the booking procedure for each request judged alone.
WITH rm AS (SELECT room_number, min(cost) AS cost, min(is_reserved) AS is_reserved,
                   min(room_type_id) AS room_type_id
            FROM (SELECT DISTINCT * FROM rooms) GROUP BY room_number HAVING count(*) = 1),
     found AS (SELECT rm.room_number, rm.cost, rm.is_reserved, rt.capacity
               FROM rm JOIN room_types rt ON rt.type_id = rm.room_type_id),
     st AS (SELECT DISTINCT rr.room_id, r.arrival, r.departure
            FROM reservations r JOIN reservation_rooms rr ON rr.reservation_id = r.reservation_id),
     judged AS (
       SELECT b.request_id, f.cost, b.arrival, b.departure,
              CASE WHEN f.room_number IS NULL THEN 'room_not_found'
                   WHEN b.people_amount > f.capacity THEN 'over_capacity'
                   WHEN f.is_reserved IS DISTINCT FROM 1 THEN 'skipped_unflagged'
                   WHEN EXISTS (SELECT 1 FROM st WHERE st.room_id = b.room_number
                                AND ((b.arrival BETWEEN st.arrival AND st.departure)
                                  OR (b.departure BETWEEN st.arrival AND st.departure))) THEN 'date_conflict'
                   WHEN b.customer_id IS NULL OR b.arrival IS NULL OR b.departure IS NULL
                     OR b.people_amount IS NULL OR b.arrival > b.departure
                     OR b.customer_id NOT IN (SELECT customer_id FROM guests WHERE customer_id IS NOT NULL)
                     THEN 'invalid_request'
                   WHEN EXISTS (SELECT 1 FROM reservations r WHERE r.customer_id = b.customer_id
                                AND r.arrival = b.arrival AND r.departure = b.departure) THEN 'duplicate_stay'
                   ELSE 'booked' END AS outcome
       FROM booking_requests b LEFT JOIN found f ON f.room_number = b.room_number)
SELECT request_id, outcome,
       CASE WHEN outcome = 'booked' THEN ((departure - arrival) * round(cost, 0))::DECIMAL(28,0) END AS total
FROM judged
