-- Every raw message with its fields as a map f from name to readings.
SELECT m.* EXCLUDE (doc), m.doc IS NULL AS malformed, gathered.f
FROM messages m
LEFT JOIN (
    SELECT feed, partition_no, offset_no,
           map_from_entries(list((name, struct_pack(kind, text, number, loose_number, instant, loose_instant)))) AS f
    FROM message_fields GROUP BY ALL
) gathered USING (feed, partition_no, offset_no)
