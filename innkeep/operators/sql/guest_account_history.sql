-- Charges and payments of each guest in order of time, with the running balance.
WITH held AS (SELECT g.customer_id, greatest(count(o.customer_id), 1) AS times, coalesce(sum(round(s.price, 0)), 0) AS services
              FROM (SELECT DISTINCT customer_id FROM guests) g
              LEFT JOIN (SELECT DISTINCT * FROM service_orders) o USING (customer_id)
              LEFT JOIN services s USING (service_id) GROUP BY g.customer_id),
     events AS (SELECT customer_id, 'stay' AS event, reservation_id AS event_id, arrival::TIMESTAMP AS happened_at,
                       (coalesce(round(total, 0), 0) * times + services)::DECIMAL(38,0) AS change
                FROM (SELECT DISTINCT * FROM reservations) JOIN held USING (customer_id)
                UNION ALL
                SELECT customer_id, 'payment', payment_id, pay_time, (-coalesce(round(amount, 0), 0))::DECIMAL(38,0)
                FROM (SELECT DISTINCT * FROM payments) JOIN held USING (customer_id))
SELECT *, sum(change) OVER (PARTITION BY customer_id ORDER BY happened_at NULLS LAST, event DESC, event_id
                            ROWS UNBOUNDED PRECEDING)::DECIMAL(38,0) AS balance
FROM events
