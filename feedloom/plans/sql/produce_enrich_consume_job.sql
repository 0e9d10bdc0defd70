WITH sent AS (
    SELECT *, record_no IN (SELECT record_no FROM produce_orders_job) AS is_published FROM order_log
), known AS (
    SELECT customer_id, arrived_at, arg_max(tier, record_no) AS tier
    FROM customer_log
    WHERE record_no IN (SELECT record_no FROM produce_customers_job)
    GROUP BY ALL
)
SELECT CASE WHEN NOT is_published THEN 'withheld'
            WHEN length(currency) != length(replace(currency, 'ß', 'SS')) THEN 'rejected'
            WHEN tier IS NOT NULL THEN 'loaded'
            ELSE 'unmatched' END AS outcome,
       order_id, sent.customer_id, amount,
       if(is_published, upper(replace(sent.currency, 'ß', 'SS')), sent.currency) AS currency,
       status, created_at, if(outcome = 'loaded', tier, NULL) AS customer_tier
FROM sent ASOF LEFT JOIN known ON sent.customer_id = known.customer_id AND sent.arrived_at >= known.arrived_at
