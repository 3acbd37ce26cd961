-- Values that break the declared formats.
SELECT 'persons' AS table_name, person_id::VARCHAR AS row_key, 'contact_number' AS column_name FROM persons WHERE contact_number IS NOT NULL AND contact_number::VARCHAR <> '' AND NOT regexp_matches(contact_number::VARCHAR, '^\+[0-9]{12}$')
UNION
SELECT 'guests' AS table_name, customer_id::VARCHAR AS row_key, 'pas_number' AS column_name FROM guests WHERE pas_number IS NOT NULL AND pas_number::VARCHAR <> '' AND NOT regexp_matches(pas_number::VARCHAR, '^[0-9]{9}$')
UNION
SELECT 'guests' AS table_name, customer_id::VARCHAR AS row_key, 'citizenship' AS column_name FROM guests WHERE citizenship IS NOT NULL AND citizenship::VARCHAR <> '' AND NOT regexp_matches(citizenship::VARCHAR, '^[a-zA-Z]{2}$')
UNION
SELECT 'rooms' AS table_name, room_number::VARCHAR AS row_key, 'room_number' AS column_name FROM rooms WHERE room_number IS NOT NULL AND room_number::VARCHAR <> '' AND NOT regexp_matches(room_number::VARCHAR, '^[0-9]{3}')
UNION
SELECT 'payments' AS table_name, payment_id::VARCHAR AS row_key, 'currency' AS column_name FROM payments WHERE currency IS NOT NULL AND currency::VARCHAR <> '' AND NOT regexp_matches(currency::VARCHAR, '^[a-zA-Z]{3}')
