SELECT 'orders' AS feed, * FROM order_topic WHERE arrived_at >= TIMESTAMPTZ '2025-04-15 00:00:00Z'
UNION ALL BY NAME
SELECT 'customers' AS feed, * FROM customer_topic WHERE arrived_at >= TIMESTAMPTZ '2025-04-15 00:00:00Z'
UNION ALL BY NAME
SELECT 'customers' AS feed, customer_topic.*
FROM customer_topic JOIN decode_customers USING (partition_no, offset_no)
WHERE error_code IS NULL AND arrived_at < TIMESTAMPTZ '2025-04-15 00:00:00Z'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY arrived_at DESC, partition_no DESC, offset_no DESC) = 1
