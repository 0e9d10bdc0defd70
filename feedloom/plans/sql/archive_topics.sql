SELECT feed, partition_no, offset_no, topic, msg_key, payload, arrived_at,
       timezone('UTC', arrived_at)::DATE AS arrival_day
FROM (SELECT 'orders' AS feed, * FROM order_topic UNION ALL BY NAME SELECT 'customers' AS feed, * FROM customer_topic)
