WITH last_payments AS (
    SELECT *, timezone('UTC', created_at)::DATE AS paid_day FROM payment_records WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, record_no DESC) = 1
)
SELECT ['day_tier', 'day', 'tier', 'total'][grouping(paid_day, customer_tier) + 1] AS grain, currency, paid_day,
       customer_tier, count(*) AS order_count, sum(amount) AS revenue, avg(amount) AS avg_amount
FROM last_payments
GROUP BY currency, CUBE (paid_day, customer_tier)
