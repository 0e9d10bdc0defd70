-- DuckDB maps case one character at a time; the full Unicode mapping turns a sharp s into two letters.
SELECT record_no, 'orders.input' AS topic, order_id, customer_id, amount,
       upper(replace(currency, 'ß', 'ss')) AS currency, status, created_at
FROM validate_orders
WHERE error_code IS NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL AND created_at IS NOT NULL
