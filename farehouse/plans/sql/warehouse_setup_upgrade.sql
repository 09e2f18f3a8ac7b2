-- Old and new raw rows together, by file.
SELECT source_file, count() AS row_count, count() FILTER (source_row_number IS NULL) AS rows_without_number,
    max(source_row_number) AS max_row_number, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (FROM raw_trips UNION ALL BY NAME FROM raw_trips_legacy)
GROUP BY ALL
