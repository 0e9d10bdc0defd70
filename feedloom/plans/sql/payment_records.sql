-- The PAID records that can be added up, with the currency upper-cased.
SELECT * REPLACE (upper(currency) AS currency)
FROM enriched_records
WHERE status = 'PAID' AND amount > 0 AND isfinite(amount) AND regexp_full_match(currency, '[A-Za-z]{3}')
  AND created_at IS NOT NULL
