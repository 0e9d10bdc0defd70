SELECT customer_id, full_name, email, tier, created_at, record_no, arrived_at,
       count(DISTINCT record_no) OVER (PARTITION BY customer_id) AS version_count
FROM customer_log
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY arrived_at DESC, record_no DESC) = 1
