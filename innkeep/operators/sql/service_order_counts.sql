-- Stay-service pairs per first name and status, +420 phones, arrivals after 2023-07-01.
WITH p AS (SELECT DISTINCT * FROM persons WHERE starts_with(contact_number, '+420')),
     g AS (SELECT DISTINCT * FROM guests),
     st AS (SELECT DISTINCT * FROM reservations WHERE arrival > DATE '2023-07-01'),
     so AS (SELECT DISTINCT * FROM service_orders),
     counted AS (SELECT p.name AS customer_name, g.status AS customer_status,
                        count(so.service_id)::BIGINT AS service_orders_count
                 FROM g JOIN p ON p.person_id = g.customer_id
                 JOIN st USING (customer_id) JOIN so USING (customer_id)
                 GROUP BY ALL)
SELECT * FROM counted WHERE service_orders_count > 0 ORDER BY customer_name NULLS LAST
