SELECT DISTINCT o.record_no, o.order_id, o.customer_id, v.tier AS tier_at_creation, o.version.tier AS tier_at_arrival,
       epoch_us(o.arrived_at) - epoch_us(o.created_at) AS delay_us
FROM log_matches o ASOF JOIN customer_versions v ON o.customer_id = v.customer_id AND o.created_at >= v.arrived_at
WHERE o.created_at < o.arrived_at AND v.tier IS DISTINCT FROM o.version.tier
