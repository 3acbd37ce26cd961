-- Payments of one batch that pass every payment rule, into an empty stored table.
WITH c AS (SELECT payment_id, round(amount, 0)::DECIMAL(18,0) AS amount, pay_time,
                  nullif(method, '') AS method, nullif(status, '') AS status,
                  nullif(currency, '') AS currency, customer_id
           FROM (SELECT DISTINCT * FROM payments)),
     v AS (SELECT payment_id, count(*) AS n FROM c GROUP BY payment_id)
SELECT c.* FROM c JOIN v USING (payment_id)
WHERE v.n = 1 AND c.amount IS NOT NULL AND c.method IS NOT NULL AND c.status IS NOT NULL
  AND c.currency IS NOT NULL AND c.customer_id IS NOT NULL
  AND c.method IN ('cash', 'card') AND c.status IN ('Pending', 'Completed', 'Failed')
  AND length(c.currency) <= 3 AND regexp_matches(c.currency, '^[a-zA-Z]{3}')
  AND c.customer_id IN (SELECT customer_id FROM guests WHERE customer_id IS NOT NULL)
