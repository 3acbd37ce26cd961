-- Stays and rooms covering each night.
WITH n AS (SELECT DISTINCT reservation_id, unnest(generate_series(arrival, departure - 1, INTERVAL 1 DAY))::DATE AS night
           FROM reservations WHERE arrival < departure)
SELECT n.night, count(DISTINCT n.reservation_id)::BIGINT AS stays,
       count(DISTINCT rr.room_id)::BIGINT AS rooms_occupied
FROM n LEFT JOIN reservation_rooms rr ON rr.reservation_id = n.reservation_id
GROUP BY n.night
