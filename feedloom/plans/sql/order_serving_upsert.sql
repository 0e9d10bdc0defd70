SELECT order_id, customer_id, amount, currency, status, created_at, customer_tier, enriched_at, record_no
FROM enriched_records
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id
                           ORDER BY created_at DESC NULLS LAST, arrived_at DESC, record_no DESC) = 1
