-- Requests whose party exceeds the requested room type's capacity.
WITH rm AS (SELECT room_number, min(room_type_id) AS room_type_id FROM (SELECT DISTINCT * FROM rooms)
            GROUP BY room_number HAVING count(*) = 1)
SELECT b.request_id, b.room_number, b.people_amount, rt.capacity
FROM booking_requests b JOIN rm ON rm.room_number = b.room_number
JOIN room_types rt ON rt.type_id = rm.room_type_id
WHERE b.people_amount > rt.capacity
