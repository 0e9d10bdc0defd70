SELECT CASE WHEN o.known THEN 'both' WHEN c.record_no IS NOT NULL THEN 'snapshot_only' ELSE 'neither' END AS match_kind,
       o.version.tier AS asof_tier, c.tier AS snapshot_tier,
       count(DISTINCT o.record_no) AS record_count, count(DISTINCT o.customer_id) AS customer_count
FROM log_matches o LEFT JOIN latest_customers c USING (customer_id)
GROUP BY ALL
