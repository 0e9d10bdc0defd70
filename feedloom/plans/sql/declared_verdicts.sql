-- For each message of a registered product and each revision of its contract, the number of bad fields.
WITH revisions AS (
    SELECT product, revision FROM contract_fields UNION SELECT product, live_revision FROM product_registry
)
SELECT p.product, r.revision, r.revision = p.live_revision AS is_live, m.feed, m.partition_no, m.offset_no,
       CASE WHEN bool_or(m.doc IS NOT NULL) THEN count(c.field_no) FILTER (WHERE (CASE c.field_type
           WHEN 'number' THEN isfinite(v.loose_number) AND coalesce(v.loose_number > c.greater_than, true)
           WHEN 'timestamp' THEN v.loose_instant IS NOT NULL
           ELSE v.text IS NOT NULL
                AND (c.field_type != 'email' OR e.email IS NOT NULL)
                AND coalesce(length(v.text) = c.exact_length, true)
                AND coalesce(list_contains(c.allowed, if(c.upper_case, upper(v.text), v.text)), true)
       END) IS NOT TRUE) END::INT AS bad_fields
FROM messages m
JOIN product_registry p ON m.topic = p.topic_in AND m.feed != 'enriched'
JOIN revisions r ON r.product = p.product
LEFT JOIN contract_fields c ON c.product = r.product AND c.revision = r.revision
LEFT JOIN message_fields v
       ON v.feed = m.feed AND v.partition_no = m.partition_no AND v.offset_no = m.offset_no AND v.name = c.field_name
LEFT JOIN valid_emails e ON e.email = v.text
GROUP BY 1, 2, 3, 4, 5, 6
