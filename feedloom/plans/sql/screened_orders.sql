-- Every order message, decoded; error_code is its decode error, else its first rule error.
SELECT partition_no, offset_no, arrived_at, payload, decode_error, error_field,
       f['orderId'].text AS order_id, f['customerId'].text AS customer_id, f['amount'].number AS amount,
       f['currency'].text AS currency, f['status'].text AS status, f['createdAt'].instant AS created_at,
       CASE WHEN decode_error IS NOT NULL THEN decode_error
            WHEN amount <= 0 OR NOT isfinite(amount) THEN 'amount_positive'
            WHEN length(currency) != 3 THEN 'currency_length'
            WHEN status = '' THEN 'status_required'
            WHEN status NOT IN ('CREATED', 'PAID', 'SHIPPED', 'DELIVERED', 'CANCELLED') THEN 'status_enum'
       END AS error_code
FROM (SELECT * REPLACE (if(decode_error IS NULL, f, NULL) AS f) FROM decoded_messages WHERE feed = 'orders')
