SELECT partition_no, offset_no, order_id, customer_id, amount, currency, status, created_at,
       decode_error AS error_code, error_field
FROM screened_orders
