SELECT feed, name AS field_name, kind AS json_type, count(*) AS message_count,
       min(arrived_at) AS first_seen_at, max(arrived_at) AS last_seen_at,
       if(feed = 'orders', name IN ('orderId', 'customerId', 'amount', 'currency', 'status', 'createdAt'),
                           name IN ('customerId', 'name', 'email', 'tier', 'createdAt')) AS is_declared
FROM message_fields JOIN messages USING (feed, partition_no, offset_no)
WHERE feed != 'enriched'
GROUP BY ALL
