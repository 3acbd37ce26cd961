-- Share of room nights sold per month over rooms in the rooms table.
WITH n AS (SELECT DISTINCT rr.room_id, unnest(generate_series(r.arrival, r.departure - 1, INTERVAL 1 DAY))::DATE AS night
           FROM reservations r JOIN reservation_rooms rr ON rr.reservation_id = r.reservation_id
           WHERE r.arrival < r.departure),
     k AS (SELECT count(DISTINCT room_number) AS n FROM rooms WHERE room_number IS NOT NULL),
     m AS (SELECT date_trunc('month', night)::DATE AS month, count(*) AS occupied
           FROM n WHERE room_id IN (SELECT room_number FROM rooms) GROUP BY 1)
SELECT m.month, m.occupied::BIGINT AS occupied_room_nights,
       (k.n * day(last_day(m.month)))::BIGINT AS available_room_nights,
       m.occupied / (k.n * day(last_day(m.month)))::DOUBLE AS occupancy_rate
FROM m, k
