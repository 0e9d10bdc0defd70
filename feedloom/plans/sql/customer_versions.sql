-- The record that each customer has from each instant on, by the customer log.
SELECT * FROM customer_log
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, arrived_at ORDER BY record_no DESC) = 1
