-- Broken cleaning rules per file and load, with an alert above 2.5 percent of rejected rows.
SELECT source_file, loaded_at, count() AS row_count,
    count() FILTER (pickup_at IS NULL OR dropoff_at IS NULL) AS missing_time_rows,
    count() FILTER (pickup_at >= dropoff_at) AS time_order_rows,
    count() - count() FILTER (trip_distance BETWEEN 0 AND 100) AS bad_distance_rows,
    count() - count() FILTER (total_amount BETWEEN 0 AND 1000) AS bad_total_rows,
    count() FILTER (NOT is_valid) AS rejected_rows,
    rejected_rows * 40 > row_count AS alert
FROM ($history_rows)
GROUP BY source_file, loaded_at
