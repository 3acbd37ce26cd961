-- Amount due per guest with each stay and each service counted once.
WITH r AS (SELECT DISTINCT * FROM reservations),
     so AS (SELECT DISTINCT * FROM service_orders),
     s AS (SELECT DISTINCT * FROM services)
SELECT g.customer_id,
       (coalesce((SELECT sum(round(r.total, 0)) FROM r WHERE r.customer_id = g.customer_id), 0)
        + coalesce((SELECT sum(round(s.price, 0)) FROM so JOIN s ON so.service_id = s.service_id
                    WHERE so.customer_id = g.customer_id), 0))::DECIMAL(38,0) AS due
FROM (SELECT DISTINCT customer_id FROM guests) g
