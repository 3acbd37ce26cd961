-- Price of every service each guest holds.
SELECT DISTINCT so.customer_id, so.service_id, p.name, p.surname,
       round(s.price, 0)::DECIMAL(18,0) AS price
FROM persons p JOIN guests g ON p.person_id = g.customer_id
JOIN service_orders so ON g.customer_id = so.customer_id
JOIN services s ON so.service_id = s.service_id
