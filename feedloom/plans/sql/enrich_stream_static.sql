SELECT partition_no, offset_no, order_id, customer_id, amount, currency, status, o.created_at, c.tier AS customer_tier
FROM screened_orders o JOIN latest_customers c USING (customer_id)
WHERE error_code IS NULL
