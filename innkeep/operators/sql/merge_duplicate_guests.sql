-- Guests merged into the account with the smallest id of the same passport, and what they bring along.
WITH merged AS (SELECT DISTINCT customer_id, survivor_id
                FROM guests JOIN (SELECT pas_number, min(customer_id) AS survivor_id FROM guests GROUP BY pas_number) USING (pas_number)
                WHERE customer_id <> survivor_id),
     orders AS (SELECT o.customer_id, o.service_id,
                       EXISTS (SELECT 1 FROM services s WHERE s.service_id = o.service_id)
                       AND NOT EXISTS (SELECT 1 FROM guests g, services s WHERE g.customer_id = m.survivor_id AND s.service_id = o.service_id
                                       AND nullif(g.status, '') <> nullif(s.required_status, '')) AS accepted
                FROM (SELECT DISTINCT * FROM service_orders) o JOIN merged m USING (customer_id))
SELECT customer_id, survivor_id,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM payments) p WHERE p.customer_id = m.customer_id) AS payments,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM reservations) r WHERE r.customer_id = m.customer_id) AS stays,
       (SELECT count(*) FROM orders o WHERE o.customer_id = m.customer_id) AS services,
       (SELECT count(*) FROM orders o WHERE o.customer_id = m.customer_id AND NOT accepted) AS services_refused
FROM merged m
