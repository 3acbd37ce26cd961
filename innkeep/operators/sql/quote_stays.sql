-- Nights, cost and total of every booking request.
WITH rm AS (SELECT room_number, min(cost) AS cost FROM (SELECT DISTINCT * FROM rooms)
            GROUP BY room_number HAVING count(*) = 1)
SELECT b.request_id, (b.departure - b.arrival)::INTEGER AS nights,
       round(rm.cost, 0)::DECIMAL(18,0) AS cost,
       ((b.departure - b.arrival) * round(rm.cost, 0))::DECIMAL(28,0) AS total
FROM booking_requests b LEFT JOIN rm ON rm.room_number = b.room_number
