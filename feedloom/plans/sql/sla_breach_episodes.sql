WITH breached AS (
    SELECT time_bucket(INTERVAL 1 HOUR, arrived_at) AS hour_at, count(*) AS records,
           count(*) FILTER (lag_us >= 200000) AS slow, max(lag_us) AS worst
    FROM record_lags WHERE product = 'orders' GROUP BY ALL HAVING slow * 100 > records
)
SELECT min(hour_at) AS started_at, max(hour_at) + INTERVAL 1 HOUR AS ended_at, sum(records)::BIGINT AS record_count,
       sum(slow)::BIGINT AS slow_count, max(worst) AS max_lag_us
FROM (SELECT *, hour_at - to_hours(row_number() OVER (ORDER BY hour_at)) AS episode FROM breached)
GROUP BY episode
