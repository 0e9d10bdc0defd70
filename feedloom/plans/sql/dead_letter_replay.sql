WITH retried AS (
    SELECT c.*, o.error_code AS first_error
    FROM screened_orders o JOIN conformed_orders c USING (partition_no, offset_no)
    WHERE c.feed = 'orders' AND o.error_code IS NOT NULL
)
SELECT partition_no, offset_no, first_error,
       CASE WHEN violations != '' THEN 'still_bad' WHEN t.tier IS NULL THEN 'unmatched' ELSE 'enriched' END AS outcome,
       order_id, r.customer_id, amount, currency, status, created_at, t.tier AS customer_tier
FROM retried r ASOF LEFT JOIN topic_tiers t ON r.customer_id = t.customer_id AND r.arrived_at >= t.arrived_at
