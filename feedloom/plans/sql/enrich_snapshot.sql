SELECT o.* EXCLUDE (arrived_at), c.tier AS customer_tier FROM order_log o JOIN latest_customers c USING (customer_id)
