-- The rows of `typed` with their trip key, and whether cleaning keeps them.
SELECT *,
    md5(concat(source_file, '|', source_row_number)) AS trip_id,
    (dropoff_at > pickup_at AND trip_distance BETWEEN 0 AND 100 AND total_amount BETWEEN 0 AND 1000) IS TRUE AS is_valid
FROM typed
