-- Every load of the trips that came more than once.
WITH loads AS (
    SELECT trip_id, loaded_at, source_file, source_row_number, is_valid, count() AS copies
    FROM ($history_rows)
    GROUP BY ALL
)
SELECT trip_id, loaded_at, source_file, source_row_number, (row_number() OVER oldest_first)::INT AS version, copies,
    lead(loaded_at) OVER oldest_first AS superseded_at, is_valid,
    is_valid AND row_number() OVER (PARTITION BY trip_id, is_valid ORDER BY loaded_at DESC) = 1 AS in_fact
FROM loads
WINDOW oldest_first AS (PARTITION BY trip_id ORDER BY loaded_at)
QUALIFY sum(copies) OVER (PARTITION BY trip_id) > 1
