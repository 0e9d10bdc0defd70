SELECT o.* EXCLUDE (arrived_at), h.version_no, h.tier AS customer_tier
FROM order_log o
LEFT JOIN customer_tier_history h
       ON o.customer_id = h.customer_id AND o.created_at >= h.valid_from AND (h.is_current OR o.created_at < h.valid_to)
