-- Text longer than its declared width, in code points.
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
