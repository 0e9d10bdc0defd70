-- DuckDB maps case one character at a time; the full Unicode mapping turns a sharp s into two letters.
WITH judged AS (
    SELECT * EXCLUDE (order_rec), concat_ws(',',
        if(order_rec IS NULL, 'order:missing_field', nullif(concat_ws(',',
            CASE WHEN order_id IS NULL THEN 'order.orderId:missing_field' END,
            CASE WHEN customer_id IS NULL THEN 'order.customerId:missing_field' END,
            CASE WHEN amount IS NULL THEN 'order.amount:missing_field'
                 WHEN amount <= 0 OR NOT isfinite(amount) THEN 'order.amount:amount_positive' END,
            CASE WHEN currency IS NULL THEN 'order.currency:missing_field'
                 WHEN length(currency) != 3 THEN 'order.currency:currency_length' END,
            CASE WHEN status IS NULL THEN 'order.status:missing_field'
                 WHEN status NOT IN ('CREATED', 'PAID', 'SHIPPED', 'DELIVERED', 'CANCELLED')
                 THEN 'order.status:status_enum' END,
            CASE WHEN created_at IS NULL THEN 'order.createdAt:missing_field' END), '')),
        CASE WHEN customer_tier IS NULL THEN 'customerTier:missing_field' END,
        CASE WHEN enriched_at IS NULL THEN 'enrichedAt:missing_field' END) AS violations
    FROM enriched_records
)
SELECT * EXCLUDE (arrived_at) REPLACE (if(violations = '', upper(replace(currency, 'ß', 'ss')), currency) AS currency)
FROM judged
