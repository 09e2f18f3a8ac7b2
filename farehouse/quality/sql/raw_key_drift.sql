-- The keys and kinds of value in each file's records.
WITH raw AS (FROM raw_trips)
SELECT source_file, field, value_kind,
    CASE WHEN file_key IS NULL THEN 'unknown' WHEN field = file_key THEN 'expected' ELSE 'case_variant' END AS status,
    count() AS row_count, count() / max(file_records) AS file_share
FROM ($raw_values)
GROUP BY ALL
