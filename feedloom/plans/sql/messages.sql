-- Every raw message; doc is its payload if that is exactly one strict JSON object, else null.
-- DuckDB also accepts NaN, infinities, trailing commas and repeated keys, so those are ruled out here.
WITH all_topics AS (
    SELECT 'orders' AS feed, * FROM order_topic
    UNION ALL BY NAME SELECT 'customers' AS feed, * FROM customer_topic
    UNION ALL BY NAME SELECT 'enriched' AS feed, * FROM enriched_topic
), parsed AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                    AND NOT regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '""', 'g'),
                                           '(?i),\s*[\]}]|nan|inf')
                   THEN payload::JSON END AS doc
    FROM all_topics
), repeating AS (
    SELECT DISTINCT feed, partition_no, offset_no
    FROM parsed, json_tree(doc) AS node
    GROUP BY feed, partition_no, offset_no, node.parent, node.key
    HAVING count(*) > 1
)
SELECT p.* REPLACE (CASE WHEN r.feed IS NULL THEN p.doc END AS doc)
FROM parsed p LEFT JOIN repeating r USING (feed, partition_no, offset_no)
