WITH dated AS (
    SELECT *, timezone('UTC', arrived_at)::DATE AS arrival_day FROM customer_log
), days AS (
    SELECT DISTINCT arrival_day AS state_day FROM dated
), states AS (
    SELECT state_day, customer_id,
           arg_max(if(tier IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM'), tier, 'OTHER'), (arrived_at, record_no)) AS held
    FROM days JOIN dated ON arrival_day <= state_day AND customer_id IS NOT NULL GROUP BY ALL
), moves AS (
    SELECT *, lag(held, 1, '') OVER (PARTITION BY customer_id ORDER BY state_day) AS held_before FROM states
), grid AS (
    SELECT state_day, unnest(['BRONZE', 'SILVER', 'GOLD', 'PLATINUM', 'OTHER']) AS tier FROM days
)
SELECT state_day, tier, count(*) FILTER (held = tier) AS customer_count,
       count(*) FILTER (held = tier AND held_before != tier) AS entered_count,
       count(*) FILTER (held != tier AND held_before = tier) AS left_count
FROM grid LEFT JOIN moves USING (state_day) GROUP BY ALL
