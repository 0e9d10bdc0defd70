WITH fields AS (
    SELECT 'orders' AS product, unnest(['order_id', 'customer_id', 'currency', 'status']) AS field_name
    UNION ALL
    SELECT 'customers', unnest(['customer_id', 'full_name', 'email', 'tier'])
), cells AS (
    SELECT 'orders' AS product, field_name, text
    FROM order_log UNPIVOT INCLUDE NULLS (text FOR field_name IN (order_id, customer_id, currency, status))
    UNION ALL
    SELECT 'customers', field_name, text
    FROM customer_log UNPIVOT INCLUDE NULLS (text FOR field_name IN (customer_id, full_name, email, tier))
), counted AS (
    SELECT *, count(text) OVER (PARTITION BY product, field_name, text) AS n FROM cells
)
SELECT product, field_name, count(n) AS row_count, count(n) - count(text) AS null_count,
       count(*) FILTER (text = '') AS empty_count, count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded_count,
       count(DISTINCT text) AS distinct_count, max(length(text))::INT AS max_length,
       first(text ORDER BY n DESC, text) AS top_value, nullif(max(n), 0) AS top_count
FROM fields LEFT JOIN counted USING (product, field_name)
GROUP BY ALL
