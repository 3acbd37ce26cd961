-- Rows read, distinct, loaded and rejected per table when loading the raw tables:
-- conform, drop repeats, refuse rows breaking a rule, a duplicate key or a loaded parent.
WITH c_persons AS (SELECT DISTINCT person_id, nullif(name, '') AS name, nullif(surname, '') AS surname, nullif(contact_number, '') AS contact_number, age, nullif(gender, '') AS gender, date_of_birth FROM persons),
v_persons AS (SELECT person_id, count(*) AS n FROM c_persons WHERE person_id IS NOT NULL GROUP BY person_id),
j_persons AS (SELECT x.*, (person_id IS NULL OR name IS NULL OR surname IS NULL OR contact_number IS NULL OR age IS NULL OR gender IS NULL OR date_of_birth IS NULL OR coalesce(length(name) > 20, false) OR coalesce(length(surname) > 30, false) OR coalesce(length(contact_number) > 13, false) OR coalesce(length(gender) > 8, false) OR coalesce(gender NOT IN ('male', 'female', 'another'), false) OR coalesce(NOT regexp_matches(contact_number::VARCHAR, '^\+[0-9]{12}$'), false) OR coalesce(age < 18, false) OR coalesce((SELECT n FROM v_persons v WHERE v.person_id = x.person_id) > 1, false)) AS bad FROM c_persons x),
l_persons AS (SELECT * FROM j_persons WHERE NOT bad),
c_room_types AS (SELECT DISTINCT type_id, nullif(name, '') AS name, capacity, pet_friendly, smoke_friendly, nullif(description, '') AS description FROM room_types),
v_room_types AS (SELECT type_id, count(*) AS n FROM c_room_types WHERE type_id IS NOT NULL GROUP BY type_id),
j_room_types AS (SELECT x.*, (type_id IS NULL OR name IS NULL OR capacity IS NULL OR pet_friendly IS NULL OR smoke_friendly IS NULL OR coalesce(length(name) > 20, false) OR coalesce(length(description) > 100, false) OR coalesce((SELECT n FROM v_room_types v WHERE v.type_id = x.type_id) > 1, false)) AS bad FROM c_room_types x),
l_room_types AS (SELECT * FROM j_room_types WHERE NOT bad),
c_services AS (SELECT DISTINCT service_id, nullif(name, '') AS name, round(price, 0)::DECIMAL(18,0) AS price, nullif(required_status, '') AS required_status FROM services),
v_services AS (SELECT service_id, count(*) AS n FROM c_services WHERE service_id IS NOT NULL GROUP BY service_id),
j_services AS (SELECT x.*, (service_id IS NULL OR name IS NULL OR price IS NULL OR coalesce(length(name) > 20, false) OR coalesce(length(required_status) > 10, false) OR coalesce(name NOT IN ('Room Cleaning', 'Breakfast', 'Spa Access', 'Gym Access', 'Wi-Fi'), false) OR coalesce(required_status NOT IN ('VIP', 'Basic', 'Regular'), false) OR coalesce((SELECT n FROM v_services v WHERE v.service_id = x.service_id) > 1, false)) AS bad FROM c_services x),
l_services AS (SELECT * FROM j_services WHERE NOT bad),
c_guests AS (SELECT DISTINCT customer_id, pas_number, nullif(status, '') AS status, nullif(citizenship, '') AS citizenship FROM guests),
v_guests AS (SELECT customer_id, count(*) AS n FROM c_guests WHERE customer_id IS NOT NULL GROUP BY customer_id),
j_guests AS (SELECT x.*, (customer_id IS NULL OR pas_number IS NULL OR citizenship IS NULL OR coalesce(length(status) > 10, false) OR coalesce(length(citizenship) > 2, false) OR coalesce(status NOT IN ('VIP', 'Basic', 'Regular'), false) OR coalesce(NOT regexp_matches(pas_number::VARCHAR, '^[0-9]{9}$'), false) OR coalesce(NOT regexp_matches(citizenship::VARCHAR, '^[a-zA-Z]{2}$'), false) OR coalesce((SELECT n FROM v_guests v WHERE v.customer_id = x.customer_id) > 1, false) OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT person_id FROM l_persons WHERE person_id IS NOT NULL))) AS bad FROM c_guests x),
l_guests AS (SELECT * FROM j_guests WHERE NOT bad),
c_staff AS (SELECT DISTINCT personnel_id, nullif(job_title, '') AS job_title, nullif(access_level, '') AS access_level FROM staff),
v_staff AS (SELECT personnel_id, count(*) AS n FROM c_staff WHERE personnel_id IS NOT NULL GROUP BY personnel_id),
j_staff AS (SELECT x.*, (personnel_id IS NULL OR job_title IS NULL OR coalesce(length(job_title) > 20, false) OR coalesce(length(access_level) > 20, false) OR coalesce(job_title NOT IN ('Receptionist', 'Cleaner', 'Cook', 'Guard', 'Bellboy'), false) OR coalesce(access_level NOT IN ('LOW', 'MEDIUM', 'HIGH'), false) OR coalesce((SELECT n FROM v_staff v WHERE v.personnel_id = x.personnel_id) > 1, false) OR (personnel_id IS NOT NULL AND personnel_id NOT IN (SELECT person_id FROM l_persons WHERE person_id IS NOT NULL))) AS bad FROM c_staff x),
l_staff AS (SELECT * FROM j_staff WHERE NOT bad),
c_rooms AS (SELECT DISTINCT room_number, floor, round(cost, 0)::DECIMAL(18,0) AS cost, is_reserved, nullif(description, '') AS description, room_type_id FROM rooms),
v_rooms AS (SELECT room_number, count(*) AS n FROM c_rooms WHERE room_number IS NOT NULL GROUP BY room_number),
j_rooms AS (SELECT x.*, (room_number IS NULL OR floor IS NULL OR cost IS NULL OR is_reserved IS NULL OR room_type_id IS NULL OR coalesce(length(description) > 100, false) OR coalesce(is_reserved NOT IN (0, 1), false) OR coalesce(NOT regexp_matches(room_number::VARCHAR, '^[0-9]{3}'), false) OR coalesce(floor < 0 OR floor > 9, false) OR coalesce((SELECT n FROM v_rooms v WHERE v.room_number = x.room_number) > 1, false) OR (room_type_id IS NOT NULL AND room_type_id NOT IN (SELECT type_id FROM l_room_types WHERE type_id IS NOT NULL))) AS bad FROM c_rooms x),
l_rooms AS (SELECT * FROM j_rooms WHERE NOT bad),
c_payments AS (SELECT DISTINCT payment_id, round(amount, 0)::DECIMAL(18,0) AS amount, pay_time, nullif(method, '') AS method, nullif(status, '') AS status, nullif(currency, '') AS currency, customer_id FROM payments),
v_payments AS (SELECT payment_id, count(*) AS n FROM c_payments WHERE payment_id IS NOT NULL GROUP BY payment_id),
j_payments AS (SELECT x.*, (payment_id IS NULL OR amount IS NULL OR method IS NULL OR status IS NULL OR currency IS NULL OR customer_id IS NULL OR coalesce(length(method) > 4, false) OR coalesce(length(status) > 10, false) OR coalesce(length(currency) > 3, false) OR coalesce(method NOT IN ('cash', 'card'), false) OR coalesce(status NOT IN ('Pending', 'Completed', 'Failed'), false) OR coalesce(NOT regexp_matches(currency::VARCHAR, '^[a-zA-Z]{3}'), false) OR coalesce((SELECT n FROM v_payments v WHERE v.payment_id = x.payment_id) > 1, false) OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM l_guests WHERE customer_id IS NOT NULL))) AS bad FROM c_payments x),
l_payments AS (SELECT * FROM j_payments WHERE NOT bad),
c_reservations AS (SELECT DISTINCT reservation_id, customer_id, arrival, departure, round(total, 0)::DECIMAL(18,0) AS total, people_amount FROM reservations),
v_reservations AS (SELECT reservation_id, count(*) AS n FROM c_reservations WHERE reservation_id IS NOT NULL GROUP BY reservation_id),
j_reservations AS (SELECT x.*, (reservation_id IS NULL OR customer_id IS NULL OR arrival IS NULL OR departure IS NULL OR total IS NULL OR people_amount IS NULL OR coalesce(arrival > departure, false) OR coalesce((SELECT n FROM v_reservations v WHERE v.reservation_id = x.reservation_id) > 1, false) OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM l_guests WHERE customer_id IS NOT NULL))) AS bad FROM c_reservations x),
l_reservations AS (SELECT * FROM j_reservations WHERE NOT bad),
c_service_orders AS (SELECT DISTINCT service_id, customer_id FROM service_orders),
v_service_orders AS (SELECT service_id, customer_id, count(*) AS n FROM c_service_orders WHERE service_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY service_id, customer_id),
j_service_orders AS (SELECT x.*, (service_id IS NULL OR customer_id IS NULL OR coalesce((SELECT n FROM v_service_orders v WHERE v.service_id = x.service_id AND v.customer_id = x.customer_id) > 1, false) OR (service_id IS NOT NULL AND service_id NOT IN (SELECT service_id FROM l_services WHERE service_id IS NOT NULL)) OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM l_guests WHERE customer_id IS NOT NULL))) AS bad FROM c_service_orders x),
l_service_orders AS (SELECT * FROM j_service_orders WHERE NOT bad),
c_staff_services AS (SELECT DISTINCT service_id, personnel_id FROM staff_services),
v_staff_services AS (SELECT service_id, personnel_id, count(*) AS n FROM c_staff_services WHERE service_id IS NOT NULL AND personnel_id IS NOT NULL GROUP BY service_id, personnel_id),
j_staff_services AS (SELECT x.*, (service_id IS NULL OR personnel_id IS NULL OR coalesce((SELECT n FROM v_staff_services v WHERE v.service_id = x.service_id AND v.personnel_id = x.personnel_id) > 1, false) OR (service_id IS NOT NULL AND service_id NOT IN (SELECT service_id FROM l_services WHERE service_id IS NOT NULL)) OR (personnel_id IS NOT NULL AND personnel_id NOT IN (SELECT personnel_id FROM l_staff WHERE personnel_id IS NOT NULL))) AS bad FROM c_staff_services x),
l_staff_services AS (SELECT * FROM j_staff_services WHERE NOT bad),
c_reservation_rooms AS (SELECT DISTINCT reservation_id, room_id FROM reservation_rooms),
v_reservation_rooms AS (SELECT reservation_id, room_id, count(*) AS n FROM c_reservation_rooms WHERE reservation_id IS NOT NULL AND room_id IS NOT NULL GROUP BY reservation_id, room_id),
j_reservation_rooms AS (SELECT x.*, (reservation_id IS NULL OR room_id IS NULL OR coalesce((SELECT n FROM v_reservation_rooms v WHERE v.reservation_id = x.reservation_id AND v.room_id = x.room_id) > 1, false) OR (reservation_id IS NOT NULL AND reservation_id NOT IN (SELECT reservation_id FROM l_reservations WHERE reservation_id IS NOT NULL)) OR (room_id IS NOT NULL AND room_id NOT IN (SELECT room_number FROM l_rooms WHERE room_number IS NOT NULL))) AS bad FROM c_reservation_rooms x),
l_reservation_rooms AS (SELECT * FROM j_reservation_rooms WHERE NOT bad),
c_booking_requests AS (SELECT DISTINCT request_id, customer_id, arrival, departure, people_amount, room_number FROM booking_requests),
j_booking_requests AS (SELECT x.*, (false) AS bad FROM c_booking_requests x),
l_booking_requests AS (SELECT * FROM j_booking_requests WHERE NOT bad)
SELECT 'persons' AS table_name, (SELECT count(*) FROM persons)::BIGINT AS rows_read, (SELECT count(*) FROM c_persons)::BIGINT AS distinct_rows, (SELECT count(*) FROM l_persons)::BIGINT AS rows_loaded, (SELECT count(*) FROM j_persons WHERE bad)::BIGINT AS rows_rejected
UNION ALL
SELECT 'room_types' AS table_name, (SELECT count(*) FROM room_types)::BIGINT AS rows_read, (SELECT count(*) FROM c_room_types)::BIGINT AS distinct_rows, (SELECT count(*) FROM l_room_types)::BIGINT AS rows_loaded, (SELECT count(*) FROM j_room_types WHERE bad)::BIGINT AS rows_rejected
UNION ALL
SELECT 'services' AS table_name, (SELECT count(*) FROM services)::BIGINT AS rows_read, (SELECT count(*) FROM c_services)::BIGINT AS distinct_rows, (SELECT count(*) FROM l_services)::BIGINT AS rows_loaded, (SELECT count(*) FROM j_services WHERE bad)::BIGINT AS rows_rejected
UNION ALL
SELECT 'guests' AS table_name, (SELECT count(*) FROM guests)::BIGINT AS rows_read, (SELECT count(*) FROM c_guests)::BIGINT AS distinct_rows, (SELECT count(*) FROM l_guests)::BIGINT AS rows_loaded, (SELECT count(*) FROM j_guests WHERE bad)::BIGINT AS rows_rejected
UNION ALL
SELECT 'staff' AS table_name, (SELECT count(*) FROM staff)::BIGINT AS rows_read, (SELECT count(*) FROM c_staff)::BIGINT AS distinct_rows, (SELECT count(*) FROM l_staff)::BIGINT AS rows_loaded, (SELECT count(*) FROM j_staff WHERE bad)::BIGINT AS rows_rejected
UNION ALL
SELECT 'rooms' AS table_name, (SELECT count(*) FROM rooms)::BIGINT AS rows_read, (SELECT count(*) FROM c_rooms)::BIGINT AS distinct_rows, (SELECT count(*) FROM l_rooms)::BIGINT AS rows_loaded, (SELECT count(*) FROM j_rooms WHERE bad)::BIGINT AS rows_rejected
UNION ALL
SELECT 'payments' AS table_name, (SELECT count(*) FROM payments)::BIGINT AS rows_read, (SELECT count(*) FROM c_payments)::BIGINT AS distinct_rows, (SELECT count(*) FROM l_payments)::BIGINT AS rows_loaded, (SELECT count(*) FROM j_payments WHERE bad)::BIGINT AS rows_rejected
UNION ALL
SELECT 'reservations' AS table_name, (SELECT count(*) FROM reservations)::BIGINT AS rows_read, (SELECT count(*) FROM c_reservations)::BIGINT AS distinct_rows, (SELECT count(*) FROM l_reservations)::BIGINT AS rows_loaded, (SELECT count(*) FROM j_reservations WHERE bad)::BIGINT AS rows_rejected
UNION ALL
SELECT 'service_orders' AS table_name, (SELECT count(*) FROM service_orders)::BIGINT AS rows_read, (SELECT count(*) FROM c_service_orders)::BIGINT AS distinct_rows, (SELECT count(*) FROM l_service_orders)::BIGINT AS rows_loaded, (SELECT count(*) FROM j_service_orders WHERE bad)::BIGINT AS rows_rejected
UNION ALL
SELECT 'staff_services' AS table_name, (SELECT count(*) FROM staff_services)::BIGINT AS rows_read, (SELECT count(*) FROM c_staff_services)::BIGINT AS distinct_rows, (SELECT count(*) FROM l_staff_services)::BIGINT AS rows_loaded, (SELECT count(*) FROM j_staff_services WHERE bad)::BIGINT AS rows_rejected
UNION ALL
SELECT 'reservation_rooms' AS table_name, (SELECT count(*) FROM reservation_rooms)::BIGINT AS rows_read, (SELECT count(*) FROM c_reservation_rooms)::BIGINT AS distinct_rows, (SELECT count(*) FROM l_reservation_rooms)::BIGINT AS rows_loaded, (SELECT count(*) FROM j_reservation_rooms WHERE bad)::BIGINT AS rows_rejected
UNION ALL
SELECT 'booking_requests' AS table_name, (SELECT count(*) FROM booking_requests)::BIGINT AS rows_read, (SELECT count(*) FROM c_booking_requests)::BIGINT AS distinct_rows, (SELECT count(*) FROM l_booking_requests)::BIGINT AS rows_loaded, (SELECT count(*) FROM j_booking_requests WHERE bad)::BIGINT AS rows_rejected
