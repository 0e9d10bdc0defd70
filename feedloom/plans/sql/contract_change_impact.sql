WITH proposals AS (
    SELECT DISTINCT product, revision
    FROM contract_fields JOIN product_registry USING (product) WHERE revision != live_revision
), pairs AS (
    SELECT product, new.revision, live.bad_fields IS NOT DISTINCT FROM 0 AS was,
           new.bad_fields IS NOT DISTINCT FROM 0 AS will
    FROM declared_verdicts live JOIN declared_verdicts new USING (product, feed, partition_no, offset_no)
    WHERE live.is_live
)
SELECT product, revision, count(*) FILTER (was AND will) AS still_accepted,
       count(*) FILTER (was AND NOT will) AS newly_rejected, count(*) FILTER (will AND NOT was) AS newly_accepted,
       count(*) FILTER (NOT was AND NOT will) AS still_rejected, newly_rejected = 0 AS is_safe
FROM proposals LEFT JOIN pairs USING (product, revision)
GROUP BY product, revision
