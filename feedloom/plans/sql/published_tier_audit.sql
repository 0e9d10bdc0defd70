SELECT DISTINCT e.record_no, e.order_id, e.customer_id, e.customer_tier, v.tier AS expected_tier,
       CASE WHEN v.record_no IS NULL THEN 'no_customer'
            WHEN EXISTS (SELECT 1 FROM customer_log h
                         WHERE h.customer_id = e.customer_id AND h.arrived_at <= e.enriched_at
                           AND h.tier IS NOT DISTINCT FROM e.customer_tier) THEN 'stale'
            ELSE 'never_held' END AS finding
FROM enriched_records e
ASOF LEFT JOIN customer_versions v ON e.customer_id = v.customer_id AND e.enriched_at >= v.arrived_at
WHERE e.customer_id IS NOT NULL AND e.enriched_at IS NOT NULL
  AND (v.record_no IS NULL OR v.tier IS DISTINCT FROM e.customer_tier)
