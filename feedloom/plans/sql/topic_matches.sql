-- Every valid order message with the tier known on its arrival, null if its customer was not known.
SELECT o.*, t.tier AS customer_tier
FROM screened_orders o ASOF LEFT JOIN topic_tiers t ON o.customer_id = t.customer_id AND o.arrived_at >= t.arrived_at
WHERE o.error_code IS NULL
