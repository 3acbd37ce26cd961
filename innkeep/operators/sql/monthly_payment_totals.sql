-- Payment volume per month and currency as delivered.
SELECT date_trunc('month', pay_time)::DATE AS month, currency, count(*)::BIGINT AS payments,
       sum(round(amount, 0)::DECIMAL(18,0))::DECIMAL(38,0) AS amount,
       coalesce(sum(CASE WHEN status = 'Completed' THEN round(amount, 0)::DECIMAL(18,0) END), 0)::DECIMAL(38,0) AS completed_amount
FROM (SELECT DISTINCT * FROM payments)
WHERE pay_time IS NOT NULL
GROUP BY 1, 2
