WITH debuts AS (SELECT customer_id, min(arrived_at) AS first_at FROM topic_tiers GROUP BY ALL)
SELECT timezone('UTC', arrived_at)::DATE AS arrival_day, count(*) AS received_count,
       count(decode_error) AS undecodable_count, count(error_code) - count(decode_error) AS invalid_count,
       count(*) FILTER (error_code IS NULL AND first_at <= arrived_at) AS enriched_count,
       count(*) FILTER (error_code IS NULL AND first_at > arrived_at) AS early_count,
       count(*) FILTER (error_code IS NULL AND first_at IS NULL) AS unknown_count
FROM screened_orders LEFT JOIN debuts USING (customer_id)
GROUP BY ALL
