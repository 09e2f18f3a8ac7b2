-- Counts, range and mean of each numeric field, per file and load.
WITH numbers AS (
    SELECT source_file, loaded_at,
        COLUMNS(* EXCLUDE (
            source_file, source_row_number, loaded_at, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag
        ))::DOUBLE
    FROM trip_records
),
cells AS (
    SELECT *, if(isfinite(cell), cell, NULL) AS finite
    FROM numbers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_file, loaded_at))))
)
SELECT source_file, loaded_at, column_name, count() AS row_count, count() - count(cell) AS null_count,
    count(cell) - count(finite) AS non_finite_count, count() FILTER (finite < 0) AS negative_count,
    count() FILTER (finite = 0) AS zero_count, count(DISTINCT finite) AS distinct_count, min(finite) AS min_value,
    max(finite) AS max_value, favg(finite) AS mean_value
FROM cells
GROUP BY ALL
