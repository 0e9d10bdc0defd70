SELECT record_no, order_id, customer_id, amount, currency, status, created_at,
       version.record_no AS customer_record_no, version.tier AS customer_tier
FROM log_matches WHERE known
