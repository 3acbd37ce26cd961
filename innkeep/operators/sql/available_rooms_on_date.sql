-- Rooms free for the night of 2024-08-15.
SELECT DISTINCT room_number FROM rooms r
WHERE NOT EXISTS (SELECT 1 FROM reservation_rooms rr JOIN reservations s ON s.reservation_id = rr.reservation_id
                  WHERE rr.room_id = r.room_number
                    AND s.arrival <= DATE '2024-08-15' AND DATE '2024-08-15' < s.departure)
