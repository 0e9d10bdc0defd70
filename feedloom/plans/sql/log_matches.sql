-- Every order row with its customer's record at arrival (version) and first record ever (debut).
WITH debuts AS (
    SELECT * FROM customer_log QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY arrived_at, record_no) = 1
)
SELECT o.*, v.record_no IS NOT NULL AS known, v AS version, d AS debut
FROM order_log o
ASOF LEFT JOIN customer_versions v ON o.customer_id = v.customer_id AND o.arrived_at >= v.arrived_at
LEFT JOIN debuts d ON o.customer_id = d.customer_id
