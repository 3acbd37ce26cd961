-- References that match no parent row.
SELECT 'guests' AS table_name, customer_id::VARCHAR AS row_key, 'customer_id' AS column_name FROM guests WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT person_id FROM persons WHERE person_id IS NOT NULL)
UNION
SELECT 'staff' AS table_name, personnel_id::VARCHAR AS row_key, 'personnel_id' AS column_name FROM staff WHERE personnel_id IS NOT NULL AND personnel_id NOT IN (SELECT person_id FROM persons WHERE person_id IS NOT NULL)
UNION
SELECT 'rooms' AS table_name, room_number::VARCHAR AS row_key, 'room_type_id' AS column_name FROM rooms WHERE room_type_id IS NOT NULL AND room_type_id NOT IN (SELECT type_id FROM room_types WHERE type_id IS NOT NULL)
UNION
SELECT 'payments' AS table_name, payment_id::VARCHAR AS row_key, 'customer_id' AS column_name FROM payments WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM guests WHERE customer_id IS NOT NULL)
UNION
SELECT 'reservations' AS table_name, reservation_id::VARCHAR AS row_key, 'customer_id' AS column_name FROM reservations WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM guests WHERE customer_id IS NOT NULL)
UNION
SELECT 'service_orders' AS table_name, coalesce(service_id::VARCHAR, '') || '|' || coalesce(customer_id::VARCHAR, '') AS row_key, 'service_id' AS column_name FROM service_orders WHERE service_id IS NOT NULL AND service_id NOT IN (SELECT service_id FROM services WHERE service_id IS NOT NULL)
UNION
SELECT 'service_orders' AS table_name, coalesce(service_id::VARCHAR, '') || '|' || coalesce(customer_id::VARCHAR, '') AS row_key, 'customer_id' AS column_name FROM service_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM guests WHERE customer_id IS NOT NULL)
UNION
SELECT 'staff_services' AS table_name, coalesce(service_id::VARCHAR, '') || '|' || coalesce(personnel_id::VARCHAR, '') AS row_key, 'service_id' AS column_name FROM staff_services WHERE service_id IS NOT NULL AND service_id NOT IN (SELECT service_id FROM services WHERE service_id IS NOT NULL)
UNION
SELECT 'staff_services' AS table_name, coalesce(service_id::VARCHAR, '') || '|' || coalesce(personnel_id::VARCHAR, '') AS row_key, 'personnel_id' AS column_name FROM staff_services WHERE personnel_id IS NOT NULL AND personnel_id NOT IN (SELECT personnel_id FROM staff WHERE personnel_id IS NOT NULL)
UNION
SELECT 'reservation_rooms' AS table_name, coalesce(reservation_id::VARCHAR, '') || '|' || coalesce(room_id::VARCHAR, '') AS row_key, 'reservation_id' AS column_name FROM reservation_rooms WHERE reservation_id IS NOT NULL AND reservation_id NOT IN (SELECT reservation_id FROM reservations WHERE reservation_id IS NOT NULL)
UNION
SELECT 'reservation_rooms' AS table_name, coalesce(reservation_id::VARCHAR, '') || '|' || coalesce(room_id::VARCHAR, '') AS row_key, 'room_id' AS column_name FROM reservation_rooms WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT room_number FROM rooms WHERE room_number IS NOT NULL)
