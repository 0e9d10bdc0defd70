WITH good AS (
    SELECT * FROM customer_log
    WHERE contains(email, '@') AND tier IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM')
    QUALIFY row_number() OVER (PARTITION BY customer_id, arrived_at ORDER BY record_no DESC) = 1
)
SELECT o.record_no, o.order_id, o.customer_id, g.record_no AS customer_record_no, g.tier AS customer_tier,
       o.version.record_no != g.record_no AS newer_rejected
FROM log_matches o ASOF JOIN good g ON o.customer_id = g.customer_id AND o.arrived_at >= g.arrived_at
