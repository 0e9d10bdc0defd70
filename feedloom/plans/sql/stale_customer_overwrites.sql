WITH newest AS (
    SELECT * FROM customer_log WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, arrived_at DESC, record_no DESC) = 1
)
SELECT customer_id, h.record_no AS held_record_no, h.tier AS held_tier, h.created_at AS held_created_at,
       n.record_no AS newest_record_no, n.tier AS newest_tier, n.created_at AS newest_created_at,
       h.tier IS DISTINCT FROM n.tier AS tier_differs
FROM latest_customers h JOIN newest n USING (customer_id)
WHERE h.created_at < n.created_at
