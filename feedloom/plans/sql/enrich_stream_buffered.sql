SELECT record_no, order_id, customer_id,
       CASE WHEN known THEN 'immediate' WHEN debut.arrived_at <= arrived_at + INTERVAL 24 HOUR THEN 'waited'
            ELSE 'expired' END AS outcome,
       CASE outcome WHEN 'immediate' THEN version.tier WHEN 'waited' THEN debut.tier END AS customer_tier,
       CASE outcome WHEN 'immediate' THEN 0
                    WHEN 'waited' THEN epoch_us(debut.arrived_at) - epoch_us(arrived_at) END AS wait_us
FROM log_matches
