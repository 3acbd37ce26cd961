-- Status-rule outcome of every distinct service order.
WITH o AS (SELECT DISTINCT service_id, customer_id FROM service_orders),
     g AS (SELECT DISTINCT customer_id, nullif(status, '') AS status FROM guests),
     s AS (SELECT DISTINCT service_id, nullif(required_status, '') AS req FROM services)
SELECT o.service_id, o.customer_id,
       CASE WHEN o.customer_id IS NULL
              OR NOT EXISTS (SELECT 1 FROM g WHERE g.customer_id = o.customer_id)
              OR NOT EXISTS (SELECT 1 FROM s WHERE s.service_id = o.service_id) THEN 'not_found'
            WHEN EXISTS (SELECT 1 FROM g, s WHERE g.customer_id = o.customer_id
                         AND s.service_id = o.service_id AND g.status <> s.req) THEN 'ineligible'
            ELSE 'accepted' END AS outcome
FROM o
