-- Removed and kept distinct rows when deleting guests without citizenship.
WITH d AS (SELECT DISTINCT customer_id FROM guests WHERE citizenship IS NULL OR citizenship = ''),
     r AS (SELECT DISTINCT * FROM reservations),
     gone AS (SELECT DISTINCT reservation_id FROM r WHERE customer_id IN (SELECT customer_id FROM d))
SELECT 'guests' AS table_name,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM d))::BIGINT AS rows_removed,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM d) OR customer_id IS NULL)::BIGINT AS rows_kept
FROM (SELECT DISTINCT * FROM guests)
UNION ALL
SELECT 'payments',
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM d))::BIGINT,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM d) OR customer_id IS NULL)::BIGINT
FROM (SELECT DISTINCT * FROM payments)
UNION ALL
SELECT 'service_orders',
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM d))::BIGINT,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM d) OR customer_id IS NULL)::BIGINT
FROM (SELECT DISTINCT * FROM service_orders)
UNION ALL
SELECT 'reservations',
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM d))::BIGINT,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM d) OR customer_id IS NULL)::BIGINT
FROM r
UNION ALL
SELECT 'reservation_rooms',
       count(*) FILTER (WHERE reservation_id IN (SELECT reservation_id FROM gone))::BIGINT,
       count(*) FILTER (WHERE reservation_id NOT IN (SELECT reservation_id FROM gone))::BIGINT
FROM (SELECT DISTINCT * FROM reservation_rooms)
