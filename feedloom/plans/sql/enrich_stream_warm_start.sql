SELECT partition_no, offset_no, order_id, customer_id, amount, currency, status, o.created_at,
       coalesce(o.customer_tier, h.tier) AS customer_tier,
       if(o.customer_tier IS NULL, 'history', 'stream') AS tier_source
FROM topic_matches o LEFT JOIN latest_customers h USING (customer_id)
WHERE o.customer_tier IS NOT NULL OR h.record_no IS NOT NULL
