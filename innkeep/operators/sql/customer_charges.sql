-- Amount due per guest, summed over the stays-by-services left join product.
WITH r AS (SELECT DISTINCT * FROM reservations),
     so AS (SELECT DISTINCT * FROM service_orders),
     s AS (SELECT DISTINCT * FROM services)
SELECT g.customer_id,
       coalesce((SELECT coalesce(sum(round(r.total, 0)), 0) + coalesce(sum(round(s.price, 0)), 0)
                 FROM r LEFT JOIN so ON r.customer_id = so.customer_id
                 LEFT JOIN s ON so.service_id = s.service_id
                 WHERE r.customer_id = g.customer_id), 0)::DECIMAL(38,0) AS due
FROM (SELECT DISTINCT customer_id FROM guests) g
