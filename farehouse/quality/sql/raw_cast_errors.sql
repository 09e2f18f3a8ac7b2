-- The records that are no JSON object, and the values that do not convert.
WITH raw AS (SELECT DISTINCT * FROM raw_trips)
SELECT source_file, source_row_number, loaded_at, '$' AS field, 'object' AS expected, NULL AS bad_text
FROM raw
WHERE src IS NOT NULL AND json_type(if(json_valid(src), src, '0')) <> 'OBJECT'
UNION ALL
SELECT source_file, source_row_number, loaded_at, field, if(field LIKE '%datetime', 'timestamp', 'number'), text
FROM ($raw_values)
WHERE field = file_key AND field <> 'store_and_fwd_flag' AND value_kind <> 'null' AND if(
    field LIKE '%datetime',
    regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
        AND TRY_CAST(text AS TIMESTAMP) IS NOT NULL,
    value_kind = 'number' OR regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
) IS NOT TRUE
