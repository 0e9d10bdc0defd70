WITH judged AS (
    SELECT c.*, normal_email, concat_ws(',',
        CASE WHEN customer_id IS NULL THEN 'customerId:missing_field' END,
        CASE WHEN full_name IS NULL THEN 'name:missing_field' END,
        CASE WHEN c.email IS NULL THEN 'email:missing_field' WHEN normal_email IS NULL THEN 'email:email_syntax' END,
        CASE WHEN tier IS NULL THEN 'tier:missing_field'
             WHEN tier NOT IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM') THEN 'tier:tier_enum' END,
        CASE WHEN created_at IS NULL THEN 'createdAt:missing_field' END) AS violations
    FROM customer_log c LEFT JOIN valid_emails e ON c.email = e.email
)
SELECT record_no, customer_id, full_name, if(violations = '', normal_email, email) AS email, tier, created_at,
       violations
FROM judged
