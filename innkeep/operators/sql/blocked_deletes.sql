-- Persons and room types still referenced by other rows.
SELECT DISTINCT 'persons' AS table_name, p.person_id::VARCHAR AS row_key, 'guests' AS blocked_by
FROM persons p WHERE p.person_id IN (SELECT customer_id FROM guests)
UNION
SELECT DISTINCT 'persons', p.person_id::VARCHAR, 'staff'
FROM persons p WHERE p.person_id IN (SELECT personnel_id FROM staff)
UNION
SELECT DISTINCT 'room_types', t.type_id::VARCHAR, 'rooms'
FROM room_types t WHERE t.type_id IN (SELECT room_type_id FROM rooms)
