-- Values outside the declared value lists.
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
