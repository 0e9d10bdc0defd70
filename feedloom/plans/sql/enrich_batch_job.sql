WITH last_tiers AS (SELECT customer_id, arg_max(tier, arrived_at) AS customer_tier FROM topic_tiers GROUP BY ALL)
SELECT partition_no, offset_no, order_id, customer_id, amount, currency, status, created_at, customer_tier
FROM screened_orders JOIN last_tiers USING (customer_id)
WHERE error_code IS NULL
