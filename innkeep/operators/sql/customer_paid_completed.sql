-- Amount paid per guest, completed payments only.
SELECT g.customer_id,
       coalesce((SELECT sum(round(amount, 0)) FROM (SELECT DISTINCT * FROM payments) p
                 WHERE p.customer_id = g.customer_id AND p.status = 'Completed'), 0)::DECIMAL(38,0) AS paid
FROM (SELECT DISTINCT customer_id FROM guests) g
