-- The rows that cleaning drops, with the rules that they break.
WITH history AS ($history_rows)
SELECT source_file, source_row_number, loaded_at, count() AS copies,
    concat_ws(
        ',',
        if(pickup_at IS NULL, 'missing_pickup', NULL),
        if(dropoff_at IS NULL, 'missing_dropoff', NULL),
        if(pickup_at >= dropoff_at, 'time_order', NULL),
        if(trip_distance BETWEEN 0 AND 100, NULL, 'distance_range'),
        if(total_amount BETWEEN 0 AND 1000, NULL, 'total_range')
    ) AS reasons,
    has_valid_version
FROM (SELECT *, bool_or(is_valid) OVER (PARTITION BY trip_id) AS has_valid_version FROM history)
WHERE NOT is_valid
GROUP BY ALL
