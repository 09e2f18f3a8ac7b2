-- The trips of reissued files for which the batch has no valid row.
WITH batch AS ($reload_rows)
SELECT trip_id, source_file, source_row_number, pickup_date, total_amount,
    if(trip_id IN (SELECT trip_id FROM batch), 'now_invalid', 'vanished') AS reason
FROM ($trip_fact)
WHERE source_file IN (SELECT source_file FROM batch) AND trip_id NOT IN (SELECT trip_id FROM batch WHERE is_valid)
