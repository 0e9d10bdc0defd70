WITH checked AS (
    SELECT 'orders' AS feed, 'Invalid order: ' AS prefix, partition_no, offset_no, arrived_at, error_code
    FROM screened_orders
    UNION ALL
    SELECT 'customers', 'Invalid customer payload: ', partition_no, offset_no, arrived_at, decode_error
    FROM screened_customers
), days AS (
    SELECT feed, timezone('UTC', arrived_at)::DATE AS arrival_day, count(*) AS message_count,
           count(error_code) = 0 AS passed,
           first(checked ORDER BY arrived_at, partition_no, offset_no) FILTER (error_code IS NOT NULL) AS bad
    FROM checked GROUP BY 1, 2
)
SELECT * EXCLUDE (bad), if(passed, message_count, 0) AS released_count, bad.partition_no AS bad_partition_no,
       bad.offset_no AS bad_offset_no, bad.error_code AS error_code, bad.prefix AS error_prefix
FROM days
