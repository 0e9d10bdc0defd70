-- Each record of both logs that has a creation time, once, with its lag in microseconds.
SELECT DISTINCT product, record_no, arrived_at, epoch_us(arrived_at) - epoch_us(created_at) AS lag_us
FROM (SELECT 'orders' AS product, * FROM order_log UNION ALL BY NAME SELECT 'customers' AS product, * FROM customer_log)
WHERE created_at IS NOT NULL
