-- The cheapest bookable room without a clash for every request that its own room cannot take.
WITH rm AS (SELECT room_number, round(min(cost), 0)::DECIMAL(18,0) AS cost, min(is_reserved) AS is_reserved,
                   min(room_type_id) AS room_type_id
            FROM (SELECT DISTINCT * FROM rooms) GROUP BY room_number HAVING count(*) = 1),
     found AS (SELECT rm.*, rt.capacity FROM rm JOIN room_types rt ON rt.type_id = rm.room_type_id),
     st AS (SELECT DISTINCT rr.room_id AS room_number, r.arrival, r.departure
            FROM reservations r JOIN reservation_rooms rr USING (reservation_id) WHERE r.arrival <= r.departure),
     clashes AS (SELECT DISTINCT b.request_id, st.room_number,
                        b.arrival BETWEEN st.arrival AND st.departure
                        OR b.departure BETWEEN st.arrival AND st.departure AS at_ends
                 FROM booking_requests b, st
                 WHERE b.arrival BETWEEN st.arrival AND st.departure OR b.departure BETWEEN st.arrival AND st.departure
                    OR (st.arrival < b.departure AND b.arrival < st.departure
                        AND st.arrival < st.departure AND b.arrival < b.departure)),
     refused AS (SELECT b.* FROM booking_requests b LEFT JOIN found f USING (room_number)
                 WHERE f.room_number IS NULL OR b.people_amount > f.capacity OR f.is_reserved IS DISTINCT FROM 1
                    OR EXISTS (SELECT 1 FROM clashes c WHERE c.request_id = b.request_id
                               AND c.room_number = b.room_number AND c.at_ends)),
     suitable AS (SELECT r.request_id, f.room_number, f.cost, (r.departure - r.arrival) * f.cost AS total
                  FROM refused r JOIN found f ON r.people_amount <= f.capacity AND f.is_reserved = 1
                  ANTI JOIN clashes c ON c.request_id = r.request_id AND c.room_number = f.room_number
                  WHERE f.cost IS NOT NULL AND r.arrival <= r.departure
                    AND r.customer_id IN (SELECT customer_id FROM guests)
                    AND NOT EXISTS (SELECT 1 FROM reservations s WHERE s.customer_id = r.customer_id
                                    AND s.arrival = r.arrival AND s.departure = r.departure)),
     best AS (SELECT * FROM suitable QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY cost, room_number) = 1)
SELECT r.request_id, best.room_number AS offered_room, best.total::DECIMAL(28,0) AS total
FROM refused r LEFT JOIN best USING (request_id)
