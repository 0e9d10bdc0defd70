SELECT order_id, status, count(*) AS row_count, count(DISTINCT record_no) AS record_count,
       count(DISTINCT (customer_id, amount, currency, created_at)) AS variant_count,
       CASE WHEN variant_count > 1 THEN 'conflict' WHEN record_count > 1 THEN 'resend' ELSE 'copy' END AS repeat_kind,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM order_log
WHERE order_id IS NOT NULL AND status IS NOT NULL
GROUP BY order_id, status
HAVING row_count > 1
