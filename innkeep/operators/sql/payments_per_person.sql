-- Raw payment total per full name, namesakes merged.
SELECT p.name, p.surname, sum(round(pm.amount, 0)::DECIMAL(18,0))::DECIMAL(38,0) AS sum_of_pays
FROM (SELECT DISTINCT * FROM persons) p
JOIN (SELECT DISTINCT * FROM guests) g ON p.person_id = g.customer_id
JOIN (SELECT DISTINCT * FROM payments) pm ON g.customer_id = pm.customer_id
GROUP BY p.name, p.surname
