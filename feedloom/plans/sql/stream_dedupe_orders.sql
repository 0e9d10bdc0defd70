SELECT * FROM order_log
WINDOW alike AS (PARTITION BY order_id, customer_id, amount, currency, status, created_at
                 ORDER BY arrived_at, record_no)
QUALIFY coalesce(arrived_at > lag(arrived_at) OVER alike + INTERVAL 1 HOUR, true)
