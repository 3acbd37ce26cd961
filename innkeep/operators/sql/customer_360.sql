-- One wide profile row per guest with a persons row.
WITH r AS (SELECT DISTINCT * FROM reservations),
     so AS (SELECT DISTINCT * FROM service_orders),
     s AS (SELECT DISTINCT * FROM services),
     pm AS (SELECT DISTINCT * FROM payments),
     base AS (
       SELECT g.customer_id, p.name, p.surname, p.contact_number, g.status,
              (SELECT count(*) FROM r WHERE r.customer_id = g.customer_id)::BIGINT AS stays,
              coalesce((SELECT sum(CASE WHEN departure - arrival > 0 THEN departure - arrival ELSE 0 END)
                        FROM r WHERE r.customer_id = g.customer_id), 0)::BIGINT AS nights,
              (SELECT count(*) FROM so WHERE so.customer_id = g.customer_id)::BIGINT AS services,
              (SELECT count(*) FROM pm WHERE pm.customer_id = g.customer_id)::BIGINT AS payments,
              coalesce((SELECT coalesce(sum(round(r.total, 0)), 0) + coalesce(sum(round(s.price, 0)), 0)
                        FROM r LEFT JOIN so ON r.customer_id = so.customer_id
                        LEFT JOIN s ON so.service_id = s.service_id
                        WHERE r.customer_id = g.customer_id), 0)::DECIMAL(38,0) AS due,
              coalesce((SELECT sum(round(amount, 0)) FROM pm WHERE pm.customer_id = g.customer_id), 0)::DECIMAL(38,0) AS paid,
              coalesce((SELECT sum(round(amount, 0)::DECIMAL(18,0) * CASE WHEN currency = 'usd' THEN 1.0
                        WHEN currency = 'eur' THEN 1.2 WHEN currency = 'gbp' THEN 1.4 ELSE 1.0 END)
                        FROM pm WHERE pm.customer_id = g.customer_id), 0)::DECIMAL(38,1) AS usd_paid
       FROM (SELECT DISTINCT * FROM guests) g JOIN (SELECT DISTINCT * FROM persons) p
         ON p.person_id = g.customer_id)
SELECT customer_id, name, surname, contact_number, status, stays, nights, services, payments,
       due, paid, (due - paid)::DECIMAL(38,0) AS balance, usd_paid
FROM base
