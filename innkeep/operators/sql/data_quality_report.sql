-- Distinct offending row keys per table, rule family and column.
SELECT table_name, 'not_null' AS check_name, column_name, count(*)::BIGINT AS violations
FROM (SELECT DISTINCT * FROM (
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
)) GROUP BY table_name, column_name
UNION ALL
SELECT table_name, 'length' AS check_name, column_name, count(*)::BIGINT AS violations
FROM (SELECT DISTINCT * FROM (
SELECT 'persons' AS table_name, person_id::VARCHAR AS row_key, 'name' AS column_name FROM persons WHERE length(name) > 20
UNION
SELECT 'persons' AS table_name, person_id::VARCHAR AS row_key, 'surname' AS column_name FROM persons WHERE length(surname) > 30
UNION
SELECT 'persons' AS table_name, person_id::VARCHAR AS row_key, 'contact_number' AS column_name FROM persons WHERE length(contact_number) > 13
UNION
SELECT 'persons' AS table_name, person_id::VARCHAR AS row_key, 'gender' AS column_name FROM persons WHERE length(gender) > 8
UNION
SELECT 'room_types' AS table_name, type_id::VARCHAR AS row_key, 'name' AS column_name FROM room_types WHERE length(name) > 20
UNION
SELECT 'room_types' AS table_name, type_id::VARCHAR AS row_key, 'description' AS column_name FROM room_types WHERE length(description) > 100
UNION
SELECT 'services' AS table_name, service_id::VARCHAR AS row_key, 'name' AS column_name FROM services WHERE length(name) > 20
UNION
SELECT 'services' AS table_name, service_id::VARCHAR AS row_key, 'required_status' AS column_name FROM services WHERE length(required_status) > 10
UNION
SELECT 'guests' AS table_name, customer_id::VARCHAR AS row_key, 'status' AS column_name FROM guests WHERE length(status) > 10
UNION
SELECT 'guests' AS table_name, customer_id::VARCHAR AS row_key, 'citizenship' AS column_name FROM guests WHERE length(citizenship) > 2
UNION
SELECT 'staff' AS table_name, personnel_id::VARCHAR AS row_key, 'job_title' AS column_name FROM staff WHERE length(job_title) > 20
UNION
SELECT 'staff' AS table_name, personnel_id::VARCHAR AS row_key, 'access_level' AS column_name FROM staff WHERE length(access_level) > 20
UNION
SELECT 'rooms' AS table_name, room_number::VARCHAR AS row_key, 'description' AS column_name FROM rooms WHERE length(description) > 100
UNION
SELECT 'payments' AS table_name, payment_id::VARCHAR AS row_key, 'method' AS column_name FROM payments WHERE length(method) > 4
UNION
SELECT 'payments' AS table_name, payment_id::VARCHAR AS row_key, 'status' AS column_name FROM payments WHERE length(status) > 10
UNION
SELECT 'payments' AS table_name, payment_id::VARCHAR AS row_key, 'currency' AS column_name FROM payments WHERE length(currency) > 3
)) GROUP BY table_name, column_name
UNION ALL
SELECT table_name, 'domain' AS check_name, column_name, count(*)::BIGINT AS violations
FROM (SELECT DISTINCT * FROM (
SELECT 'persons' AS table_name, person_id::VARCHAR AS row_key, 'gender' AS column_name FROM persons WHERE gender IS NOT NULL AND gender <> '' AND gender NOT IN ('male', 'female', 'another')
UNION
SELECT 'services' AS table_name, service_id::VARCHAR AS row_key, 'name' AS column_name FROM services WHERE name IS NOT NULL AND name <> '' AND name NOT IN ('Room Cleaning', 'Breakfast', 'Spa Access', 'Gym Access', 'Wi-Fi')
UNION
SELECT 'services' AS table_name, service_id::VARCHAR AS row_key, 'required_status' AS column_name FROM services WHERE required_status IS NOT NULL AND required_status <> '' AND required_status NOT IN ('VIP', 'Basic', 'Regular')
UNION
SELECT 'guests' AS table_name, customer_id::VARCHAR AS row_key, 'status' AS column_name FROM guests WHERE status IS NOT NULL AND status <> '' AND status NOT IN ('VIP', 'Basic', 'Regular')
UNION
SELECT 'staff' AS table_name, personnel_id::VARCHAR AS row_key, 'job_title' AS column_name FROM staff WHERE job_title IS NOT NULL AND job_title <> '' AND job_title NOT IN ('Receptionist', 'Cleaner', 'Cook', 'Guard', 'Bellboy')
UNION
SELECT 'staff' AS table_name, personnel_id::VARCHAR AS row_key, 'access_level' AS column_name FROM staff WHERE access_level IS NOT NULL AND access_level <> '' AND access_level NOT IN ('LOW', 'MEDIUM', 'HIGH')
UNION
SELECT 'rooms' AS table_name, room_number::VARCHAR AS row_key, 'is_reserved' AS column_name FROM rooms WHERE is_reserved IS NOT NULL AND is_reserved NOT IN (0, 1)
UNION
SELECT 'payments' AS table_name, payment_id::VARCHAR AS row_key, 'method' AS column_name FROM payments WHERE method IS NOT NULL AND method <> '' AND method NOT IN ('cash', 'card')
UNION
SELECT 'payments' AS table_name, payment_id::VARCHAR AS row_key, 'status' AS column_name FROM payments WHERE status IS NOT NULL AND status <> '' AND status NOT IN ('Pending', 'Completed', 'Failed')
)) GROUP BY table_name, column_name
UNION ALL
SELECT table_name, 'pattern' AS check_name, column_name, count(*)::BIGINT AS violations
FROM (SELECT DISTINCT * FROM (
SELECT 'persons' AS table_name, person_id::VARCHAR AS row_key, 'contact_number' AS column_name FROM persons WHERE contact_number IS NOT NULL AND contact_number::VARCHAR <> '' AND NOT regexp_matches(contact_number::VARCHAR, '^\+[0-9]{12}$')
UNION
SELECT 'guests' AS table_name, customer_id::VARCHAR AS row_key, 'pas_number' AS column_name FROM guests WHERE pas_number IS NOT NULL AND pas_number::VARCHAR <> '' AND NOT regexp_matches(pas_number::VARCHAR, '^[0-9]{9}$')
UNION
SELECT 'guests' AS table_name, customer_id::VARCHAR AS row_key, 'citizenship' AS column_name FROM guests WHERE citizenship IS NOT NULL AND citizenship::VARCHAR <> '' AND NOT regexp_matches(citizenship::VARCHAR, '^[a-zA-Z]{2}$')
UNION
SELECT 'rooms' AS table_name, room_number::VARCHAR AS row_key, 'room_number' AS column_name FROM rooms WHERE room_number IS NOT NULL AND room_number::VARCHAR <> '' AND NOT regexp_matches(room_number::VARCHAR, '^[0-9]{3}')
UNION
SELECT 'payments' AS table_name, payment_id::VARCHAR AS row_key, 'currency' AS column_name FROM payments WHERE currency IS NOT NULL AND currency::VARCHAR <> '' AND NOT regexp_matches(currency::VARCHAR, '^[a-zA-Z]{3}')
)) GROUP BY table_name, column_name
UNION ALL
SELECT table_name, 'range' AS check_name, column_name, count(*)::BIGINT AS violations
FROM (SELECT DISTINCT * FROM (
SELECT 'persons' AS table_name, person_id::VARCHAR AS row_key, 'age' AS column_name FROM persons WHERE age < 18
UNION
SELECT 'rooms' AS table_name, room_number::VARCHAR AS row_key, 'floor' AS column_name FROM rooms WHERE floor < 0 OR floor > 9
UNION
SELECT 'reservations' AS table_name, reservation_id::VARCHAR AS row_key, 'departure' AS column_name FROM reservations WHERE arrival > departure
)) GROUP BY table_name, column_name
UNION ALL
SELECT table_name, 'orphan' AS check_name, column_name, count(*)::BIGINT AS violations
FROM (SELECT DISTINCT * FROM (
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
)) GROUP BY table_name, column_name
UNION ALL
SELECT table_name, 'duplicate_key' AS check_name, CASE table_name WHEN 'persons' THEN 'person_id' WHEN 'room_types' THEN 'type_id' WHEN 'services' THEN 'service_id' WHEN 'guests' THEN 'customer_id' WHEN 'staff' THEN 'personnel_id' WHEN 'rooms' THEN 'room_number' WHEN 'payments' THEN 'payment_id' WHEN 'reservations' THEN 'reservation_id' WHEN 'service_orders' THEN 'service_id|customer_id' WHEN 'staff_services' THEN 'service_id|personnel_id' WHEN 'reservation_rooms' THEN 'reservation_id|room_id' END AS column_name,
       count(*)::BIGINT AS violations
FROM (
SELECT 'persons' AS table_name, person_id::VARCHAR AS row_key, count(*)::BIGINT AS rows, count(DISTINCT (person_id, name, surname, contact_number, age, gender, date_of_birth))::BIGINT AS distinct_rows FROM persons WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(*) > 1
UNION ALL
SELECT 'room_types' AS table_name, type_id::VARCHAR AS row_key, count(*)::BIGINT AS rows, count(DISTINCT (type_id, name, capacity, pet_friendly, smoke_friendly, description))::BIGINT AS distinct_rows FROM room_types WHERE type_id IS NOT NULL GROUP BY type_id HAVING count(*) > 1
UNION ALL
SELECT 'services' AS table_name, service_id::VARCHAR AS row_key, count(*)::BIGINT AS rows, count(DISTINCT (service_id, name, price, required_status))::BIGINT AS distinct_rows FROM services WHERE service_id IS NOT NULL GROUP BY service_id HAVING count(*) > 1
UNION ALL
SELECT 'guests' AS table_name, customer_id::VARCHAR AS row_key, count(*)::BIGINT AS rows, count(DISTINCT (customer_id, pas_number, status, citizenship))::BIGINT AS distinct_rows FROM guests WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'staff' AS table_name, personnel_id::VARCHAR AS row_key, count(*)::BIGINT AS rows, count(DISTINCT (personnel_id, job_title, access_level))::BIGINT AS distinct_rows FROM staff WHERE personnel_id IS NOT NULL GROUP BY personnel_id HAVING count(*) > 1
UNION ALL
SELECT 'rooms' AS table_name, room_number::VARCHAR AS row_key, count(*)::BIGINT AS rows, count(DISTINCT (room_number, floor, cost, is_reserved, description, room_type_id))::BIGINT AS distinct_rows FROM rooms WHERE room_number IS NOT NULL GROUP BY room_number HAVING count(*) > 1
UNION ALL
SELECT 'payments' AS table_name, payment_id::VARCHAR AS row_key, count(*)::BIGINT AS rows, count(DISTINCT (payment_id, amount, pay_time, method, status, currency, customer_id))::BIGINT AS distinct_rows FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
UNION ALL
SELECT 'reservations' AS table_name, reservation_id::VARCHAR AS row_key, count(*)::BIGINT AS rows, count(DISTINCT (reservation_id, customer_id, arrival, departure, total, people_amount))::BIGINT AS distinct_rows FROM reservations WHERE reservation_id IS NOT NULL GROUP BY reservation_id HAVING count(*) > 1
UNION ALL
SELECT 'service_orders' AS table_name, coalesce(service_id::VARCHAR, '') || '|' || coalesce(customer_id::VARCHAR, '') AS row_key, count(*)::BIGINT AS rows, count(DISTINCT (service_id, customer_id))::BIGINT AS distinct_rows FROM service_orders WHERE service_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY service_id, customer_id HAVING count(*) > 1
UNION ALL
SELECT 'staff_services' AS table_name, coalesce(service_id::VARCHAR, '') || '|' || coalesce(personnel_id::VARCHAR, '') AS row_key, count(*)::BIGINT AS rows, count(DISTINCT (service_id, personnel_id))::BIGINT AS distinct_rows FROM staff_services WHERE service_id IS NOT NULL AND personnel_id IS NOT NULL GROUP BY service_id, personnel_id HAVING count(*) > 1
UNION ALL
SELECT 'reservation_rooms' AS table_name, coalesce(reservation_id::VARCHAR, '') || '|' || coalesce(room_id::VARCHAR, '') AS row_key, count(*)::BIGINT AS rows, count(DISTINCT (reservation_id, room_id))::BIGINT AS distinct_rows FROM reservation_rooms WHERE reservation_id IS NOT NULL AND room_id IS NOT NULL GROUP BY reservation_id, room_id HAVING count(*) > 1
) GROUP BY table_name
