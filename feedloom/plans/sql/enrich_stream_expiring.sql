SELECT record_no, order_id, customer_id, known AND arrived_at < version.arrived_at + INTERVAL 720 HOUR AS is_matched,
       CASE WHEN is_matched THEN version.tier END AS customer_tier,
       CASE WHEN is_matched THEN epoch_us(arrived_at) - epoch_us(version.arrived_at) END AS age_us
FROM log_matches
