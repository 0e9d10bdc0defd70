SELECT partition_no, offset_no, 'rejected' AS outcome, error_code, NULL AS customer_tier
FROM screened_orders WHERE error_code IS NOT NULL
UNION ALL
SELECT partition_no, offset_no, if(customer_tier IS NULL, 'unmatched', 'enriched'), NULL, customer_tier
FROM topic_matches
