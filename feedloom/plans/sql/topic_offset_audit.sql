WITH steps AS (
    SELECT feed, partition_no, offset_no, offset_no - lag(offset_no) OVER w AS step,
           epoch_us(max(arrived_at) OVER w) - epoch_us(arrived_at) AS backward_us
    FROM (SELECT 'orders' AS feed, * FROM order_topic
          UNION ALL BY NAME SELECT 'customers' AS feed, * FROM customer_topic
          UNION ALL BY NAME SELECT 'enriched' AS feed, * FROM enriched_topic)
    WINDOW w AS (PARTITION BY feed, partition_no ORDER BY offset_no)
)
SELECT feed, partition_no, count(*) AS message_count, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       count(*) FILTER (step > 1) AS gap_count, last_offset - first_offset + 1 - message_count AS missing_count,
       count(*) FILTER (backward_us > 0) AS backward_count, max(backward_us) AS max_backward_us
FROM steps GROUP BY feed, partition_no
