SELECT partition_no, offset_no, order_id, customer_id, amount, currency, status, created_at, customer_tier,
       if(arrived_at < TIMESTAMPTZ '2025-04-15 00:00:00Z', 1, 2) AS run_no
FROM topic_matches WHERE customer_tier IS NOT NULL
