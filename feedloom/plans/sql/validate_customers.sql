SELECT * EXCLUDE (arrived_at),
       CASE WHEN contains(email, '@') IS NOT TRUE THEN 'email_has_at'
            WHEN (tier IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM')) IS NOT TRUE THEN 'tier_enum' END AS error_code,
       CASE error_code WHEN 'email_has_at' THEN 'invalid email: ' || coalesce(email, 'null')
                       WHEN 'tier_enum' THEN 'invalid tier: ' || coalesce(tier, 'null') END AS error_message
FROM customer_log
