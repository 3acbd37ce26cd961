-- The three printed statement lines of each guest's balance.
WITH r AS (SELECT DISTINCT * FROM reservations),
     so AS (SELECT DISTINCT * FROM service_orders),
     s AS (SELECT DISTINCT * FROM services),
     due AS (
       SELECT g.customer_id,
              coalesce((SELECT coalesce(sum(round(r.total, 0)), 0) + coalesce(sum(round(s.price, 0)), 0)
                        FROM r LEFT JOIN so ON r.customer_id = so.customer_id
                        LEFT JOIN s ON so.service_id = s.service_id
                        WHERE r.customer_id = g.customer_id), 0)::DECIMAL(38,0) AS due,
              coalesce((SELECT sum(round(amount, 0)) FROM (SELECT DISTINCT * FROM payments) p
                        WHERE p.customer_id = g.customer_id), 0)::DECIMAL(38,0) AS paid
       FROM (SELECT DISTINCT customer_id FROM guests) g),
     b AS (SELECT d.customer_id, 'Customer ' || coalesce(p.name, '') || ' ' || coalesce(p.surname, '') AS who,
                  d.due, d.paid, (d.due - d.paid)::DECIMAL(38,0) AS balance
           FROM due d JOIN (SELECT DISTINCT * FROM persons) p ON p.person_id = d.customer_id)
SELECT customer_id, 1 AS line_no, who || ' have total orders on: $' || due::VARCHAR AS line FROM b
UNION ALL SELECT customer_id, 2, who || ' paid: $' || paid::VARCHAR FROM b
UNION ALL SELECT customer_id, 3, who || ' have to pay: $' || balance::VARCHAR FROM b
