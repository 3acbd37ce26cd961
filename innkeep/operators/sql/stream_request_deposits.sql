-- Payments that guests sent within 14 days of a request, for requests whose wait has ended.
WITH first AS (SELECT * FROM payment_deliveries
               QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY delivered_at, delivery_id) = 1),
     over AS (SELECT * FROM timed_requests
              WHERE customer_id IS NOT NULL
                AND requested_at + INTERVAL 336 HOUR < least((SELECT max(requested_at) FROM timed_requests),
                                                             (SELECT max(delivered_at) FROM payment_deliveries)))
SELECT r.request_id, r.customer_id, count(p.payment_id) AS payments,
       coalesce(sum(round(p.amount, 0)), 0)::DECIMAL(38,0) AS deposit
FROM over r LEFT JOIN first p ON p.customer_id = r.customer_id
                             AND p.delivered_at BETWEEN r.requested_at AND r.requested_at + INTERVAL 336 HOUR
GROUP BY r.request_id, r.customer_id
