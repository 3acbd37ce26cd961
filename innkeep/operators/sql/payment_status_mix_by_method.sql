-- Payments per month, method and status as delivered.
SELECT date_trunc('month', pay_time)::DATE AS month, method, status, count(*)::BIGINT AS payments,
       sum(round(amount, 0)::DECIMAL(18,0))::DECIMAL(38,0) AS amount
FROM (SELECT DISTINCT * FROM payments)
WHERE pay_time IS NOT NULL
GROUP BY 1, 2, 3
