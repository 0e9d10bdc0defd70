WITH decodable AS (
    SELECT feed, msg_key, f['customerId'].text AS customer_id,
           count(DISTINCT partition_no) OVER (PARTITION BY feed, customer_id) AS partitions
    FROM decoded_messages WHERE decode_error IS NULL
)
SELECT feed, count(*) AS message_count, count(*) - count(msg_key) AS unkeyed_count,
       count(*) FILTER (msg_key != customer_id) AS miskeyed_count, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT customer_id) FILTER (partitions > 1) AS split_customer_count
FROM decodable GROUP BY feed
