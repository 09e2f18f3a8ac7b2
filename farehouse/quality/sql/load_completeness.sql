-- The row numbers that each load of a file lacks, within it and at its end.
WITH loads AS (
    SELECT source_file, loaded_at, count() AS row_count,
        count(DISTINCT source_row_number) FILTER (source_row_number > 0) AS distinct_rows,
        greatest(max(source_row_number), 0) AS last_row_number
    FROM trip_records
    GROUP BY ALL
)
SELECT *, last_row_number - distinct_rows AS missing_rows,
    max(last_row_number) OVER (PARTITION BY source_file ORDER BY loaded_at) - last_row_number AS cut_rows,
    missing_rows = 0 AND cut_rows = 0 AS is_complete
FROM loads
