-- Guests with payments but no stay.
SELECT g.customer_id,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM payments) p WHERE p.customer_id = g.customer_id)::BIGINT AS payments,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM service_orders) s WHERE s.customer_id = g.customer_id)::BIGINT AS services
FROM (SELECT DISTINCT customer_id FROM guests) g
WHERE EXISTS (SELECT 1 FROM payments p WHERE p.customer_id = g.customer_id)
  AND NOT EXISTS (SELECT 1 FROM reservations r WHERE r.customer_id = g.customer_id)
