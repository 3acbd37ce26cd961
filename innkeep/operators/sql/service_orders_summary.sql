-- Stay-service pairs per first name and status.
WITH p AS (SELECT DISTINCT * FROM persons), g AS (SELECT DISTINCT * FROM guests),
     st AS (SELECT DISTINCT * FROM reservations), so AS (SELECT DISTINCT * FROM service_orders)
SELECT p.name AS customer_name, g.status AS customer_status,
       count(so.service_id)::BIGINT AS service_orders_count
FROM g JOIN p ON p.person_id = g.customer_id
JOIN st USING (customer_id) JOIN so USING (customer_id)
GROUP BY ALL
