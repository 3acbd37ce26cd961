-- Stays with exactly the given dates, one row per linked room.
SELECT DISTINCT r.reservation_id, rr.room_id, r.customer_id, r.arrival, r.departure,
       round(r.total, 0)::DECIMAL(18,0) AS total, r.people_amount
FROM (SELECT DISTINCT * FROM reservations) r
JOIN (SELECT DISTINCT * FROM reservation_rooms) rr ON r.reservation_id = rr.reservation_id
WHERE r.arrival = DATE '2024-07-01' AND r.departure = DATE '2024-07-04'
