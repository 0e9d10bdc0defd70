WITH per_code AS (
    SELECT time_bucket(INTERVAL 1 HOUR, arrived_at) - to_hours(back) AS window_start, error_code, count(*) AS n
    FROM screened_orders, range(3) AS hours(back)
    GROUP BY ALL
)
SELECT window_start, sum(n)::BIGINT AS message_count, sum(if(error_code IS NULL, 0, n))::BIGINT AS rejected_count,
       rejected_count / message_count AS reject_share,
       first(error_code ORDER BY n DESC, error_code) FILTER (error_code IS NOT NULL) AS top_error,
       rejected_count >= 3 AND rejected_count * 5 > message_count AS is_alert
FROM per_code GROUP BY window_start
