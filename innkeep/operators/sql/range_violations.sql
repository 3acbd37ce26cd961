-- Guests under 18, floors outside 0-9, stays ending before they begin.
SELECT 'persons' AS table_name, person_id::VARCHAR AS row_key, 'age' AS column_name FROM persons WHERE age < 18
UNION
SELECT 'rooms' AS table_name, room_number::VARCHAR AS row_key, 'floor' AS column_name FROM rooms WHERE floor < 0 OR floor > 9
UNION
SELECT 'reservations' AS table_name, reservation_id::VARCHAR AS row_key, 'departure' AS column_name FROM reservations WHERE arrival > departure
