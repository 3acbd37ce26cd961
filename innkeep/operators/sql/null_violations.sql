-- Mandatory values that are null or empty text.
SELECT 'persons' AS table_name, person_id::VARCHAR AS row_key, 'person_id' AS column_name FROM persons WHERE person_id IS NULL
UNION
SELECT 'persons' AS table_name, person_id::VARCHAR AS row_key, 'name' AS column_name FROM persons WHERE (name IS NULL OR name = '')
UNION
SELECT 'persons' AS table_name, person_id::VARCHAR AS row_key, 'surname' AS column_name FROM persons WHERE (surname IS NULL OR surname = '')
UNION
SELECT 'persons' AS table_name, person_id::VARCHAR AS row_key, 'contact_number' AS column_name FROM persons WHERE (contact_number IS NULL OR contact_number = '')
UNION
SELECT 'persons' AS table_name, person_id::VARCHAR AS row_key, 'age' AS column_name FROM persons WHERE age IS NULL
UNION
SELECT 'persons' AS table_name, person_id::VARCHAR AS row_key, 'gender' AS column_name FROM persons WHERE (gender IS NULL OR gender = '')
UNION
SELECT 'persons' AS table_name, person_id::VARCHAR AS row_key, 'date_of_birth' AS column_name FROM persons WHERE date_of_birth IS NULL
UNION
SELECT 'room_types' AS table_name, type_id::VARCHAR AS row_key, 'type_id' AS column_name FROM room_types WHERE type_id IS NULL
UNION
SELECT 'room_types' AS table_name, type_id::VARCHAR AS row_key, 'name' AS column_name FROM room_types WHERE (name IS NULL OR name = '')
UNION
SELECT 'room_types' AS table_name, type_id::VARCHAR AS row_key, 'capacity' AS column_name FROM room_types WHERE capacity IS NULL
UNION
SELECT 'room_types' AS table_name, type_id::VARCHAR AS row_key, 'pet_friendly' AS column_name FROM room_types WHERE pet_friendly IS NULL
UNION
SELECT 'room_types' AS table_name, type_id::VARCHAR AS row_key, 'smoke_friendly' AS column_name FROM room_types WHERE smoke_friendly IS NULL
UNION
SELECT 'services' AS table_name, service_id::VARCHAR AS row_key, 'service_id' AS column_name FROM services WHERE service_id IS NULL
UNION
SELECT 'services' AS table_name, service_id::VARCHAR AS row_key, 'name' AS column_name FROM services WHERE (name IS NULL OR name = '')
UNION
SELECT 'services' AS table_name, service_id::VARCHAR AS row_key, 'price' AS column_name FROM services WHERE price IS NULL
UNION
SELECT 'guests' AS table_name, customer_id::VARCHAR AS row_key, 'customer_id' AS column_name FROM guests WHERE customer_id IS NULL
UNION
SELECT 'guests' AS table_name, customer_id::VARCHAR AS row_key, 'pas_number' AS column_name FROM guests WHERE pas_number IS NULL
UNION
SELECT 'guests' AS table_name, customer_id::VARCHAR AS row_key, 'citizenship' AS column_name FROM guests WHERE (citizenship IS NULL OR citizenship = '')
UNION
SELECT 'staff' AS table_name, personnel_id::VARCHAR AS row_key, 'personnel_id' AS column_name FROM staff WHERE personnel_id IS NULL
UNION
SELECT 'staff' AS table_name, personnel_id::VARCHAR AS row_key, 'job_title' AS column_name FROM staff WHERE (job_title IS NULL OR job_title = '')
UNION
SELECT 'rooms' AS table_name, room_number::VARCHAR AS row_key, 'room_number' AS column_name FROM rooms WHERE room_number IS NULL
UNION
SELECT 'rooms' AS table_name, room_number::VARCHAR AS row_key, 'floor' AS column_name FROM rooms WHERE floor IS NULL
UNION
SELECT 'rooms' AS table_name, room_number::VARCHAR AS row_key, 'cost' AS column_name FROM rooms WHERE cost IS NULL
UNION
SELECT 'rooms' AS table_name, room_number::VARCHAR AS row_key, 'is_reserved' AS column_name FROM rooms WHERE is_reserved IS NULL
UNION
SELECT 'rooms' AS table_name, room_number::VARCHAR AS row_key, 'room_type_id' AS column_name FROM rooms WHERE room_type_id IS NULL
UNION
SELECT 'payments' AS table_name, payment_id::VARCHAR AS row_key, 'payment_id' AS column_name FROM payments WHERE payment_id IS NULL
UNION
SELECT 'payments' AS table_name, payment_id::VARCHAR AS row_key, 'amount' AS column_name FROM payments WHERE amount IS NULL
UNION
SELECT 'payments' AS table_name, payment_id::VARCHAR AS row_key, 'method' AS column_name FROM payments WHERE (method IS NULL OR method = '')
UNION
SELECT 'payments' AS table_name, payment_id::VARCHAR AS row_key, 'status' AS column_name FROM payments WHERE (status IS NULL OR status = '')
UNION
SELECT 'payments' AS table_name, payment_id::VARCHAR AS row_key, 'currency' AS column_name FROM payments WHERE (currency IS NULL OR currency = '')
UNION
SELECT 'payments' AS table_name, payment_id::VARCHAR AS row_key, 'customer_id' AS column_name FROM payments WHERE customer_id IS NULL
UNION
SELECT 'reservations' AS table_name, reservation_id::VARCHAR AS row_key, 'reservation_id' AS column_name FROM reservations WHERE reservation_id IS NULL
UNION
SELECT 'reservations' AS table_name, reservation_id::VARCHAR AS row_key, 'customer_id' AS column_name FROM reservations WHERE customer_id IS NULL
UNION
SELECT 'reservations' AS table_name, reservation_id::VARCHAR AS row_key, 'arrival' AS column_name FROM reservations WHERE arrival IS NULL
UNION
SELECT 'reservations' AS table_name, reservation_id::VARCHAR AS row_key, 'departure' AS column_name FROM reservations WHERE departure IS NULL
UNION
SELECT 'reservations' AS table_name, reservation_id::VARCHAR AS row_key, 'total' AS column_name FROM reservations WHERE total IS NULL
UNION
SELECT 'reservations' AS table_name, reservation_id::VARCHAR AS row_key, 'people_amount' AS column_name FROM reservations WHERE people_amount IS NULL
UNION
SELECT 'service_orders' AS table_name, coalesce(service_id::VARCHAR, '') || '|' || coalesce(customer_id::VARCHAR, '') AS row_key, 'service_id' AS column_name FROM service_orders WHERE service_id IS NULL
UNION
SELECT 'service_orders' AS table_name, coalesce(service_id::VARCHAR, '') || '|' || coalesce(customer_id::VARCHAR, '') AS row_key, 'customer_id' AS column_name FROM service_orders WHERE customer_id IS NULL
UNION
SELECT 'staff_services' AS table_name, coalesce(service_id::VARCHAR, '') || '|' || coalesce(personnel_id::VARCHAR, '') AS row_key, 'service_id' AS column_name FROM staff_services WHERE service_id IS NULL
UNION
SELECT 'staff_services' AS table_name, coalesce(service_id::VARCHAR, '') || '|' || coalesce(personnel_id::VARCHAR, '') AS row_key, 'personnel_id' AS column_name FROM staff_services WHERE personnel_id IS NULL
UNION
SELECT 'reservation_rooms' AS table_name, coalesce(reservation_id::VARCHAR, '') || '|' || coalesce(room_id::VARCHAR, '') AS row_key, 'reservation_id' AS column_name FROM reservation_rooms WHERE reservation_id IS NULL
UNION
SELECT 'reservation_rooms' AS table_name, coalesce(reservation_id::VARCHAR, '') || '|' || coalesce(room_id::VARCHAR, '') AS row_key, 'room_id' AS column_name FROM reservation_rooms WHERE room_id IS NULL
