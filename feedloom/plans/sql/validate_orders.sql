-- The message is left out because engines spell numbers differently.
SELECT * EXCLUDE (arrived_at),
       CASE WHEN (amount > 0 AND isfinite(amount)) IS NOT TRUE THEN 'amount_positive'
            WHEN length(currency) IS DISTINCT FROM 3 THEN 'currency_length'
            WHEN coalesce(status, '') = '' THEN 'status_required'
            WHEN status NOT IN ('CREATED', 'PAID', 'SHIPPED', 'DELIVERED', 'CANCELLED') THEN 'status_enum'
       END AS error_code
FROM order_log
