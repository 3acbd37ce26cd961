-- Per service: holders and holders meeting its required status.
WITH o AS (SELECT DISTINCT service_id, customer_id FROM service_orders WHERE customer_id IS NOT NULL),
     g AS (SELECT DISTINCT customer_id, nullif(status, '') AS status FROM guests),
     s AS (SELECT DISTINCT service_id, nullif(required_status, '') AS req FROM services),
     judged AS (
       SELECT o.service_id, o.customer_id,
              CASE WHEN NOT EXISTS (SELECT 1 FROM g WHERE g.customer_id = o.customer_id)
                     OR NOT EXISTS (SELECT 1 FROM s WHERE s.service_id = o.service_id) THEN 'not_found'
                   WHEN EXISTS (SELECT 1 FROM g, s WHERE g.customer_id = o.customer_id
                                AND s.service_id = o.service_id AND g.status <> s.req) THEN 'ineligible'
                   ELSE 'accepted' END AS outcome
       FROM o)
SELECT sv.service_id, sv.name AS service_name,
       (SELECT count(*) FROM judged j WHERE j.service_id = sv.service_id)::BIGINT AS holders,
       (SELECT count(*) FROM judged j WHERE j.service_id = sv.service_id AND j.outcome = 'accepted')::BIGINT AS eligible_holders
FROM (SELECT DISTINCT service_id, name FROM services) sv
