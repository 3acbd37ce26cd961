-- Each guest's payments settle its stays one after another, oldest first.
WITH credit AS (SELECT g.customer_id, greatest(coalesce(sum(round(p.amount, 0)), 0), 0) AS credit
                FROM (SELECT DISTINCT customer_id FROM guests) g
                LEFT JOIN (SELECT DISTINCT * FROM payments) p USING (customer_id) GROUP BY g.customer_id),
     stays AS (SELECT reservation_id, customer_id, credit,
                      greatest(coalesce(round(total, 0), 0), 0)::DECIMAL(18,0) AS total,
                      sum(greatest(coalesce(round(total, 0), 0), 0)) OVER (
                          PARTITION BY customer_id ORDER BY arrival NULLS LAST, reservation_id) AS so_far
               FROM (SELECT DISTINCT * FROM reservations) JOIN credit USING (customer_id))
SELECT reservation_id, customer_id, total,
       greatest(least(total, credit - so_far + total), 0)::DECIMAL(38,0) AS settled,
       (total - greatest(least(total, credit - so_far + total), 0))::DECIMAL(38,0) AS unpaid
FROM stays
