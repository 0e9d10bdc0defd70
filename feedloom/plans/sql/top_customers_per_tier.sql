WITH paying AS (
    SELECT tier, customer_id, full_name, count(DISTINCT order_id) AS paid_orders
    FROM latest_customers JOIN order_log USING (customer_id)
    WHERE status = 'PAID' AND order_id IS NOT NULL AND tier IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM')
    GROUP BY ALL
)
SELECT tier, (row_number() OVER (PARTITION BY tier ORDER BY paid_orders DESC, customer_id))::INT AS rank_no,
       customer_id, full_name, paid_orders
FROM paying QUALIFY rank_no <= 10
