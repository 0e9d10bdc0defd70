SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS window_start, customer_tier, currency,
       count(*) AS payment_count, sum(amount) AS amount_sum
FROM payment_records
WHERE arrived_at BETWEEN created_at - INTERVAL 1 HOUR AND created_at + INTERVAL 1 HOUR
GROUP BY ALL
