-- Runs of free nights of every room from 2023 to 2025.
WITH nights AS (SELECT r.room_number, n.night::DATE AS night
                FROM (SELECT DISTINCT room_number FROM rooms) r,
                     range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) n(night)),
     taken AS (SELECT DISTINCT rr.room_id AS room_number, n.night::DATE AS night
               FROM reservation_rooms rr JOIN reservations s USING (reservation_id),
                    range(s.arrival, s.departure, INTERVAL 1 DAY) n(night)),
     free AS (SELECT *, night - row_number() OVER (PARTITION BY room_number ORDER BY night)::INT AS run
              FROM nights ANTI JOIN taken USING (room_number, night))
SELECT room_number, min(night) AS free_from, (max(night) + 1)::DATE AS free_until, count(*) AS nights
FROM free GROUP BY room_number, run
