-- One row per key of each well-formed message, and of the order nested in it, with every reading of its value.
WITH top_level AS (
    SELECT feed, partition_no, offset_no, member.key AS name, member.value AS val, false AS nested
    FROM messages, json_each(doc) AS member
), all_levels AS (
    SELECT * FROM top_level
    UNION ALL
    SELECT feed, partition_no, offset_no, 'order.' || member.key, member.value, true
    FROM (SELECT * FROM top_level WHERE feed = 'enriched' AND name = 'order' AND json_type(val) = 'OBJECT'),
         json_each(val) AS member
), typed AS (
    SELECT * EXCLUDE (val), val ->> '$' AS raw,
           CASE WHEN json_type(val) = 'VARCHAR' THEN 'string'
                WHEN json_type(val) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(coalesce(json_type(val), 'null')) END AS kind,
           regexp_extract(
               raw, '^(\d{4}-\d\d-\d\d)(?:([T ])((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?)?$',
               ['day', 'gap', 'clock', 'fraction', 'zone']) AS t
    FROM all_levels
)
SELECT feed, partition_no, offset_no, name, nested, kind,
       CASE WHEN kind = 'string' THEN raw END AS text,
       CASE WHEN kind = 'number' THEN raw::DOUBLE END AS number,
       CASE WHEN kind = 'number' OR regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN raw::DOUBLE END AS loose_number,
       CASE WHEN kind = 'number'
            THEN try(make_timestamptz((raw::DECIMAL(30, 9) * if(number > 2e10, 1000, 1000000))::BIGINT))
            ELSE try_cast(t.day || ' ' || coalesce(nullif(t.clock, ''), '00:00:00') || left(t.fraction, 7)
                          || coalesce(nullif(t.zone, ''), 'Z') AS TIMESTAMPTZ) END AS loose_instant,
       CASE WHEN t.gap = 'T' AND t.zone != '' THEN loose_instant END AS instant
FROM typed
