SELECT c.customer_id, c.full_name, c.email, c.tier, c.created_at, count(DISTINCT o.order_id) AS order_count,
       count(DISTINCT o.order_id) FILTER (o.status = 'CANCELLED') AS cancelled_count,
       min(o.arrived_at) AS first_order_at, max(o.arrived_at) AS last_order_at, 'customers.enriched' AS topic
FROM latest_customers c LEFT JOIN order_log o ON c.customer_id = o.customer_id AND o.order_id IS NOT NULL
GROUP BY ALL
