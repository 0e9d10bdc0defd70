-- The messages of both input topics with their first decode error.
WITH first_faults AS (
    SELECT *, list_filter(
        if(feed = 'orders', ['orderId', 'customerId', 'amount', 'currency', 'status', 'createdAt'],
                            ['customerId', 'name', 'email', 'tier', 'createdAt']),
        lambda k: CASE k WHEN 'amount' THEN f[k].number IS NULL
                         WHEN 'createdAt' THEN f[k].instant IS NULL
                         ELSE f[k].text IS NULL END)[1] AS bad
    FROM message_maps WHERE feed != 'enriched'
)
SELECT * EXCLUDE (bad), CASE WHEN NOT malformed THEN bad END AS error_field,
       CASE WHEN malformed THEN 'malformed_json'
            WHEN bad IS NULL THEN NULL
            WHEN f[bad].kind IS NULL THEN 'missing_field'
            WHEN bad = 'createdAt' AND f[bad].kind = 'string' THEN 'bad_timestamp'
            ELSE 'wrong_type' END AS decode_error
FROM first_faults
