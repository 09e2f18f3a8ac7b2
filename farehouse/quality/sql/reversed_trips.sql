-- Trips and the reversals of the same charge, paired in the order of file and row number.
WITH latest AS (SELECT DISTINCT ON (trip_id) * FROM ($history_rows) ORDER BY is_valid DESC, loaded_at DESC),
charges AS (
    SELECT *, dense_rank() OVER (
        ORDER BY vendor_id, pickup_at, dropoff_at, pickup_location_id, dropoff_location_id, abs(total_amount)
    ) AS charge
    FROM latest
    WHERE is_valid OR total_amount < 0
),
queued AS (
    SELECT *, row_number() OVER (PARTITION BY charge, is_valid ORDER BY source_file, source_row_number) AS place
    FROM charges
)
SELECT trip.trip_id, trip.pickup_at::DATE AS pickup_date, trip.total_amount,
    reversal.source_file AS reversal_source_file, reversal.source_row_number AS reversal_row_number
FROM queued AS trip JOIN queued AS reversal USING (charge, place)
WHERE trip.is_valid AND NOT reversal.is_valid
