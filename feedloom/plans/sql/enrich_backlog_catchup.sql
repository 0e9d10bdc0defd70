SELECT 'orders' AS feed, partition_no, offset_no, outcome, customer_tier FROM enrich_stream_poison_recovery
UNION ALL
SELECT 'customers', partition_no, offset_no, if(error_code IS NULL, 'applied', 'rejected'), NULL FROM decode_customers
