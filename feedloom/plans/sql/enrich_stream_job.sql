SELECT 'orders.enriched' AS topic, order_id AS msg_key, order_id, customer_id, amount, currency, status, created_at,
       customer_tier
FROM topic_matches WHERE customer_tier IS NOT NULL
