-- Key values occurring in more than one row.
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
