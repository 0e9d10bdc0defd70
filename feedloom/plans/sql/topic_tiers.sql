-- The tier that each customer has from each instant on, by the customer topic.
SELECT customer_id, arrived_at, tier
FROM screened_customers
WHERE decode_error IS NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, arrived_at ORDER BY partition_no DESC, offset_no DESC) = 1
