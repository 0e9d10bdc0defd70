SELECT partition_no, offset_no, order_id, customer_id, amount, currency, status, created_at, customer_tier,
       timezone('UTC', arrived_at)::DATE AS arrival_day
FROM topic_matches WHERE customer_tier IS NOT NULL
