SELECT product, feed, partition_no, offset_no, bad_fields IS NOT DISTINCT FROM 0 AS accepted, bad_fields
FROM declared_verdicts WHERE is_live
