WITH ids AS (
    SELECT is_order, customer_id, count(DISTINCT record_no) AS records,
           translate(trim(customer_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (SELECT true AS is_order, * FROM order_log UNION ALL BY NAME SELECT false AS is_order, * FROM customer_log)
    GROUP BY is_order, customer_id
)
SELECT o.customer_id, o.records AS record_count,
       first(c.customer_id ORDER BY c.records DESC, c.customer_id) AS suggested_id, count(*) AS candidate_count
FROM ids o JOIN ids c ON o.is_order AND NOT c.is_order AND o.folded = c.folded
GROUP BY o.customer_id, o.records
HAVING bool_and(o.customer_id != c.customer_id)
