SELECT partition_no, offset_no, customer_id, full_name, email, tier, created_at, decode_error AS error_code, error_field
FROM screened_customers
