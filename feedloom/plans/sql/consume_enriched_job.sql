WITH judged AS (
    SELECT * EXCLUDE (feed, arrived_at, f, violations), f['customerTier'].text AS customer_tier,
           f['enrichedAt'].loose_instant AS enriched_at,
           violations = '' AND customer_tier IS NOT NULL AND enriched_at IS NOT NULL AS accepted
    FROM conformed_orders WHERE feed = 'enriched'
)
SELECT partition_no, offset_no, accepted FROM judged WHERE NOT accepted
UNION ALL BY NAME
SELECT * FROM judged WHERE accepted
