-- Full names held by at least two distinct guests.
SELECT p.name, p.surname, count(DISTINCT g.customer_id)::BIGINT AS guests
FROM persons p JOIN guests g ON p.person_id = g.customer_id
WHERE p.name IS NOT NULL AND p.surname IS NOT NULL
GROUP BY p.name, p.surname HAVING count(DISTINCT g.customer_id) >= 2
