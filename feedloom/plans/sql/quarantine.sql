SELECT partition_no, offset_no, 'good' AS outcome, order_id, customer_id, amount, currency, status, created_at
FROM screened_orders WHERE error_code IS NULL
UNION ALL BY NAME
SELECT partition_no, offset_no, 'dead' AS outcome, payload, if(decode_error IS NULL, 'rule', 'decode') AS error_stage,
       error_code
FROM screened_orders WHERE error_code IS NOT NULL
