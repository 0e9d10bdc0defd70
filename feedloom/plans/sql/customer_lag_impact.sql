WITH lags AS (
    SELECT unnest([1, 5, 60, 3600, 86400]) AS lag_seconds
), probes AS (
    SELECT DISTINCT record_no, customer_id, version.tier AS tier, lag_seconds,
           arrived_at - to_seconds(lag_seconds) AS seen_at
    FROM log_matches, lags WHERE known
), effects AS (
    SELECT lag_seconds,
           CASE WHEN v.record_no IS NULL THEN 'lost' WHEN v.tier IS DISTINCT FROM p.tier THEN 'changed'
                ELSE 'same' END AS effect
    FROM probes p ASOF LEFT JOIN customer_versions v ON p.customer_id = v.customer_id AND p.seen_at >= v.arrived_at
)
SELECT lag_seconds, count(effect) AS matched_count, count(*) FILTER (effect = 'lost') AS lost_count,
       count(*) FILTER (effect = 'changed') AS changed_count, count(*) FILTER (effect = 'same') AS same_count
FROM lags LEFT JOIN effects USING (lag_seconds)
GROUP BY ALL
