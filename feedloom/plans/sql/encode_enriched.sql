SELECT record_no, order_id, customer_id, amount, currency, status, customer_tier,
       regexp_replace(strftime(timezone('UTC', created_at), '%Y-%m-%dT%H:%M:%S.%fZ'), '(\.000)?000Z', 'Z')
           AS created_at_text,
       regexp_replace(strftime(timezone('UTC', enriched_at), '%Y-%m-%dT%H:%M:%S.%fZ'), '(\.000)?000Z', 'Z')
           AS enriched_at_text
FROM enriched_records
WHERE COLUMNS(*) IS NOT NULL AND isfinite(amount)
