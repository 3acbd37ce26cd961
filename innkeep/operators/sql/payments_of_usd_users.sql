-- Every payment of guests who paid at least once in 'usd'.
SELECT DISTINCT pm.payment_id, p.name, p.surname, round(pm.amount, 0)::DECIMAL(18,0) AS amount,
       pm.pay_time
FROM (SELECT DISTINCT * FROM persons) p
JOIN (SELECT DISTINCT * FROM guests) g ON p.person_id = g.customer_id
JOIN (SELECT DISTINCT * FROM payments) pm ON g.customer_id = pm.customer_id
WHERE g.customer_id IN (SELECT customer_id FROM payments WHERE currency = 'usd')
