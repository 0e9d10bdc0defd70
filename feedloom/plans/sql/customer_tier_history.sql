WITH starts AS (
    SELECT * FROM customer_versions
    WINDOW w AS (PARTITION BY customer_id ORDER BY arrived_at)
    QUALIFY row_number() OVER w = 1 OR tier IS DISTINCT FROM lag(tier) OVER w
)
SELECT customer_id, row_number() OVER w AS version_no, tier, arrived_at AS valid_from,
       lead(arrived_at) OVER w AS valid_to, lead(arrived_at) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY customer_id ORDER BY arrived_at)
