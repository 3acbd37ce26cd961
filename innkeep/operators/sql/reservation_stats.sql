-- Stay statistics per full name, namesakes merged.
SELECT p.name, p.surname,
       avg(round(r.total, 0)::DECIMAL(18,0))::DOUBLE AS average_reservation_cost,
       count(*)::BIGINT AS reservations_amount, max(r.people_amount) AS max_people
FROM (SELECT DISTINCT * FROM persons) p
JOIN (SELECT DISTINCT * FROM guests) g ON p.person_id = g.customer_id
JOIN (SELECT DISTINCT * FROM reservations) r ON g.customer_id = r.customer_id
GROUP BY p.name, p.surname
