WITH usable AS (
    SELECT * FROM enriched_records WHERE order_id IS NOT NULL AND created_at IS NOT NULL
), openings AS (
    SELECT * FROM usable WHERE status = 'CREATED'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at, record_no) = 1
), journeys AS (
    SELECT order_id, o.customer_tier, list(u.status) AS reached,
           min(epoch_us(u.created_at) - epoch_us(o.created_at)) FILTER (u.status = 'DELIVERED') AS took
    FROM openings o JOIN usable u USING (order_id) GROUP BY ALL
)
SELECT customer_tier, count(*) AS created_count, count(*) FILTER ('PAID' IN reached) AS paid_count,
       count(*) FILTER ('SHIPPED' IN reached) AS shipped_count,
       count(*) FILTER ('DELIVERED' IN reached) AS delivered_count,
       count(*) FILTER ('CANCELLED' IN reached) AS cancelled_count,
       (list(took ORDER BY took) FILTER (took >= 0))[(count(*) FILTER (took >= 0) + 1) // 2] AS median_delivery_us
FROM journeys GROUP BY ALL
