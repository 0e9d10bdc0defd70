WITH counted AS (
    SELECT product, timezone('UTC', arrived_at)::DATE AS arrival_day, coalesce(error_code, 'ok') AS result_code,
           error_field, count(*) AS message_count
    FROM (SELECT 'orders' AS product, * FROM screened_orders
          UNION ALL BY NAME SELECT 'customers' AS product, * FROM screened_customers)
    GROUP BY ALL
)
SELECT counted.*, message_count / sum(message_count) OVER (PARTITION BY product, arrival_day) AS day_share, owner_team
FROM counted LEFT JOIN product_registry USING (product)
