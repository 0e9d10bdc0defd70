SELECT customer_id, full_name, email, tier, created_at, arrived_at, partition_no, offset_no,
       arrived_at < TIMESTAMPTZ '2025-04-15 00:00:00Z' AS carried_over
FROM decode_customers JOIN customer_topic USING (partition_no, offset_no)
WHERE error_code IS NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY arrived_at DESC, partition_no DESC, offset_no DESC) = 1
