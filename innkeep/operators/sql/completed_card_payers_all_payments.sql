-- All payments of guests with at least one completed card payment.
SELECT DISTINCT pm.payment_id, p.name, p.surname, round(pm.amount, 0)::DECIMAL(18,0) AS amount,
       pm.currency, pm.pay_time, pm.method, pm.status
FROM (SELECT DISTINCT * FROM persons) p
JOIN (SELECT DISTINCT * FROM guests) g ON p.person_id = g.customer_id
JOIN (SELECT DISTINCT * FROM payments) pm ON g.customer_id = pm.customer_id
WHERE EXISTS (SELECT 1 FROM payments q WHERE q.customer_id = pm.customer_id
              AND q.method = 'card' AND q.status = 'Completed')
