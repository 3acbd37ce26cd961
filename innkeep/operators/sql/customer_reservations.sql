-- Guests with each of their stays.
SELECT DISTINCT r.reservation_id, p.name, p.surname, g.status, g.citizenship,
       r.arrival, r.departure, round(r.total, 0)::DECIMAL(18,0) AS total, r.people_amount
FROM (SELECT DISTINCT * FROM persons) p
JOIN (SELECT DISTINCT * FROM guests) g ON p.person_id = g.customer_id
JOIN (SELECT DISTINCT * FROM reservations) r ON g.customer_id = r.customer_id
