-- Per paying guest, payments converted to US dollars through a rate table.
SELECT g.customer_id, p.name AS customer_name, g.status AS customer_status,
       sum(round(pm.amount, 0)::DECIMAL(18,0) * coalesce(fx.rate, 1.0))::DECIMAL(38,1) AS total_payment_in_usd
FROM (SELECT DISTINCT * FROM payments) pm
LEFT JOIN (VALUES ('usd', 1.0), ('eur', 1.2), ('gbp', 1.4)) fx(code, rate) ON fx.code = pm.currency
JOIN (SELECT DISTINCT * FROM guests) g ON g.customer_id = pm.customer_id
JOIN (SELECT DISTINCT * FROM persons) p ON p.person_id = g.customer_id
GROUP BY g.customer_id, p.name, g.status
