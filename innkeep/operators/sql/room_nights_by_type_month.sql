-- Occupied room nights per room type and month.
WITH n AS (SELECT DISTINCT rr.room_id, unnest(generate_series(r.arrival, r.departure - 1, INTERVAL 1 DAY))::DATE AS night
           FROM reservations r JOIN reservation_rooms rr ON rr.reservation_id = r.reservation_id
           WHERE r.arrival < r.departure),
     rt AS (SELECT DISTINCT rm.room_number, rm.room_type_id FROM rooms rm
            JOIN room_types t ON t.type_id = rm.room_type_id)
SELECT rt.room_type_id AS type_id, date_trunc('month', n.night)::DATE AS month,
       count(*)::BIGINT AS room_nights
FROM n JOIN rt ON rt.room_number = n.room_id
GROUP BY 1, 2
