WITH openings AS (
    SELECT order_id, record_no, customer_id, arrived_at + INTERVAL 24 HOUR AS deadline_at
    FROM order_log
    WHERE status = 'CREATED' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, record_no) = 1
)
SELECT * FROM openings o
WHERE deadline_at < (SELECT max(arrived_at) FROM order_log)
  AND NOT EXISTS (SELECT 1 FROM order_log r
                  WHERE r.order_id = o.order_id AND r.arrived_at <= o.deadline_at
                    AND r.status IN ('PAID', 'SHIPPED', 'DELIVERED', 'CANCELLED'))
