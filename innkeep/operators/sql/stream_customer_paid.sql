-- Amount paid per customer seen on the payment stream, each payment id once.
SELECT customer_id, coalesce(sum(round(amount, 0)), 0)::DECIMAL(38,0) AS paid
FROM (SELECT DISTINCT * FROM payments)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
