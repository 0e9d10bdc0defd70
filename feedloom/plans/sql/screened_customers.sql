-- Every customer message, decoded; error_code is its decode error, else its first rule error.
SELECT partition_no, offset_no, arrived_at, decode_error, error_field,
       f['customerId'].text AS customer_id, f['name'].text AS full_name, f['email'].text AS email,
       f['tier'].text AS tier, f['createdAt'].instant AS created_at,
       CASE WHEN decode_error IS NOT NULL THEN decode_error
            WHEN NOT contains(email, '@') THEN 'email_has_at'
            WHEN tier NOT IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM') THEN 'tier_enum'
       END AS error_code
FROM (SELECT * REPLACE (if(decode_error IS NULL, f, NULL) AS f) FROM decoded_messages WHERE feed = 'customers')
