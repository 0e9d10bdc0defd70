SELECT record_no, order_id, customer_id, amount, currency, status, created_at,
       version.tier AS customer_tier, version.full_name AS customer_name, version.email AS customer_email
FROM log_matches WHERE known
