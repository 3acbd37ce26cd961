-- Distinct payments with money in whole units and empty text as null.
SELECT payment_id, round(amount, 0)::DECIMAL(18,0) AS amount, pay_time,
       nullif(method, '') AS method, nullif(status, '') AS status, nullif(currency, '') AS currency,
       customer_id
FROM (SELECT DISTINCT * FROM payments)
