WITH days AS (
    SELECT product, timezone('UTC', arrived_at)::DATE AS arrival_day, count(*) AS n,
           list(lag_us ORDER BY lag_us) AS lags
    FROM record_lags GROUP BY ALL
)
SELECT product, arrival_day, n AS record_count, lags[(n + 1) // 2] AS p50_us, lags[(99 * n + 99) // 100] AS p99_us,
       lags[n] AS max_us, p99_us < p99_limit_ms * 1000 AS p99_met,
       list_sum([(lag >= freshness_limit_ms * 1000)::INT FOR lag IN lags])::BIGINT AS stale_count
FROM days LEFT JOIN product_registry USING (product)
