-- The enriched log with the order's fields as columns.
SELECT record_no, order_rec.*, * EXCLUDE (record_no) FROM enriched_log
