-- Both topics go out in six waves of equal length; an order sees every customer record up to the end of its wave.
WITH span AS (
    SELECT min(epoch_us(arrived_at)) AS first_us, max(epoch_us(arrived_at)) + 1 - first_us AS length_us
    FROM (SELECT arrived_at FROM order_topic UNION ALL SELECT arrived_at FROM customer_topic)
), waves AS (
    SELECT first_us + length_us * n // 6 AS start_us, first_us + length_us * (n + 1) // 6 AS end_us
    FROM span, range(6) AS numbers(n)
), served AS (
    SELECT end_us, customer_id, arg_max(tier, (arrived_at, partition_no, offset_no)) AS tier
    FROM screened_customers JOIN waves ON epoch_us(arrived_at) < end_us
    WHERE decode_error IS NULL
    GROUP BY ALL
)
SELECT o.partition_no, o.offset_no, o.order_id AS msg_key, o.error_code,
       if(o.error_code IS NULL, served.tier, NULL) AS customer_tier,
       CASE WHEN o.error_code IS NOT NULL THEN 'orders.rejected'
            WHEN served.tier IS NULL THEN 'orders.unmatched'
            ELSE 'orders.enriched'
       END AS topic
FROM screened_orders o
JOIN waves ON epoch_us(o.arrived_at) >= waves.start_us AND epoch_us(o.arrived_at) < waves.end_us
LEFT JOIN served ON served.end_us = waves.end_us AND served.customer_id = o.customer_id
