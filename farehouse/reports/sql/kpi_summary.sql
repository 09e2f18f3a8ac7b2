-- The headline figures of all trips.
WITH figures AS (
    SELECT count() AS trip_count, fsum(total_amount) AS gross_revenue, favg(total_amount) AS avg_fare,
        favg(trip_distance) AS avg_distance, favg(100 * is_airport_trip::INT) AS airport_trip_pct
    FROM ($trip_fact)
)
SELECT trip_count, round(COLUMNS(* EXCLUDE (trip_count))::DECIMAL(30, 9), 2)::DOUBLE FROM figures
