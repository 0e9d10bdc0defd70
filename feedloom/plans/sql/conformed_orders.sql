-- The order in each message of the order topic and of the enriched topic, read under the lenient contract.
WITH picked AS (
    SELECT *, if(feed = 'enriched', 'order.', '') AS prefix FROM message_maps WHERE feed != 'customers'
), judged AS (
    SELECT *, if(malformed, 'malformed_json', coalesce(array_to_string([
        k || ':' || CASE
            WHEN f[prefix || k].kind IS NULL THEN 'missing_field'
            WHEN k = 'amount' THEN CASE
                WHEN f[prefix || k].loose_number IS NULL THEN 'wrong_type'
                WHEN f[prefix || k].loose_number <= 0 OR isinf(f[prefix || k].loose_number) THEN 'amount_positive' END
            WHEN k = 'createdAt' AND f[prefix || k].kind IN ('string', 'number') THEN CASE
                WHEN f[prefix || k].loose_instant IS NULL THEN 'bad_timestamp' END
            WHEN f[prefix || k].kind != 'string' THEN 'wrong_type'
            WHEN k = 'currency' AND length(f[prefix || k].text) != 3 THEN 'currency_length'
            WHEN k = 'status' AND f[prefix || k].text NOT IN ('CREATED', 'PAID', 'SHIPPED', 'DELIVERED', 'CANCELLED')
                THEN 'status_enum'
        END FOR k IN ['orderId', 'customerId', 'amount', 'currency', 'status', 'createdAt']], ','), '')) AS violations,
        if(violations = '', f, NULL) AS good
    FROM picked
)
SELECT feed, partition_no, offset_no, arrived_at, f,
       good[prefix || 'orderId'].text AS order_id, good[prefix || 'customerId'].text AS customer_id,
       good[prefix || 'amount'].loose_number AS amount, upper(good[prefix || 'currency'].text) AS currency,
       good[prefix || 'status'].text AS status, good[prefix || 'createdAt'].loose_instant AS created_at, violations
FROM judged
