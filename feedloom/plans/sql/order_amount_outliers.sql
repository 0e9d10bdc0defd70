WITH usable AS (
    SELECT DISTINCT record_no, order_id, customer_id, upper(currency) AS currency, amount
    FROM order_log WHERE amount > 0 AND isfinite(amount) AND regexp_full_match(currency, '[A-Za-z]{3}')
), medians AS (
    SELECT currency, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount FROM usable GROUP BY ALL
)
SELECT *, amount / median_amount AS times_median
FROM usable JOIN medians USING (currency) WHERE amount > 20 * median_amount
