WITH steps AS (
    SELECT *, lag(status) OVER w AS from_status, lag(created_at) OVER w AS previous_at
    FROM (SELECT DISTINCT * FROM order_log)
    WHERE order_id IS NOT NULL AND status IN ('CREATED', 'PAID', 'SHIPPED', 'DELIVERED', 'CANCELLED')
    WINDOW w AS (PARTITION BY order_id ORDER BY arrived_at, record_no)
)
SELECT from_status, status AS to_status, count(*) AS transition_count, count(DISTINCT order_id) AS order_count,
       count(*) FILTER (created_at < previous_at) AS out_of_order_count
FROM steps GROUP BY ALL
