SELECT DISTINCT record_no, order_id, customer_id, arrived_at,
       CASE WHEN customer_id IS NULL THEN 'no_id' WHEN debut.record_no IS NULL THEN 'unknown'
            ELSE 'early' END AS reason,
       epoch_us(debut.arrived_at) - epoch_us(arrived_at) AS wait_us, debut.tier AS first_tier
FROM log_matches WHERE NOT known
