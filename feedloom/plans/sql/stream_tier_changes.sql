WITH steps AS (
    SELECT *, list_position(['BRONZE', 'SILVER', 'GOLD', 'PLATINUM'], tier) AS rank FROM customer_log
)
SELECT record_no, customer_id, lag(tier) OVER w AS old_tier, tier AS new_tier,
       CASE WHEN lag(rank) OVER w < rank THEN 'upgrade' WHEN lag(rank) OVER w > rank THEN 'downgrade'
            ELSE 'new' END AS change_kind,
       arrived_at
FROM steps
WHERE customer_id IS NOT NULL AND rank > 0
WINDOW w AS (PARTITION BY customer_id ORDER BY arrived_at, record_no)
QUALIFY old_tier IS DISTINCT FROM new_tier
