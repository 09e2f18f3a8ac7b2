-- What became of each file's loaded rows.
WITH files AS (
    SELECT source_file, count(DISTINCT loaded_at) AS loads, count() AS raw_rows,
        count() FILTER (NOT is_valid) AS rejected_rows, count() FILTER (is_valid) AS staged_rows,
        staged_rows - count(DISTINCT trip_id) FILTER (is_valid) AS superseded_rows,
        staged_rows - superseded_rows AS fact_rows, count(DISTINCT trip_id) - fact_rows AS lost_trips
    FROM ($history_rows)
    GROUP BY source_file
)
FROM files
LEFT JOIN (SELECT source_file, fsum(total_amount) AS gross_revenue FROM ($trip_fact) GROUP BY ALL) USING (source_file)
