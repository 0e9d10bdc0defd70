WITH verdicts AS (
    SELECT feed, error_code, violations = '' AS accepts, c.currency != f['currency'].text AS changed
    FROM screened_orders JOIN conformed_orders c USING (partition_no, offset_no)
    WHERE feed = 'orders'
    UNION ALL
    SELECT feed, error_code,
           (f['customerId'].kind = 'string' AND f['name'].kind = 'string' AND e.email IS NOT NULL
            AND f['tier'].text IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM')
            AND f['createdAt'].loose_instant IS NOT NULL) IS TRUE,
           e.email != e.normal_email
    FROM screened_customers JOIN message_maps USING (partition_no, offset_no)
    LEFT JOIN valid_emails e ON e.email = f['email'].text
    WHERE feed = 'customers'
)
SELECT feed, coalesce(error_code, 'ok') AS job_result, accepts AS contract_accepts, count(*) AS message_count,
       count(*) FILTER (accepts AND changed) AS normalized_count, (error_code IS NULL) = accepts AS agree
FROM verdicts GROUP BY ALL
