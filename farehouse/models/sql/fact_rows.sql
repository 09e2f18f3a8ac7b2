-- One fact row for the latest valid version of each trip in `marked`.
WITH dimension AS ($zone_dimension),
newest AS (
    SELECT DISTINCT ON (source_file, source_row_number) * FROM marked WHERE is_valid ORDER BY loaded_at DESC NULLS FIRST
),
located AS (
    SELECT *,
        (SELECT dimension FROM dimension WHERE location_id = pickup_location_id) AS origin,
        (SELECT dimension FROM dimension WHERE location_id = dropoff_location_id) AS goal
    FROM newest
)
SELECT trip_id, vendor_id, pickup_at, dropoff_at, time_bucket(INTERVAL 1 HOUR, pickup_at) AS pickup_hour,
    pickup_at::DATE AS pickup_date, hour(pickup_at)::INT AS pickup_hour_of_day,
    strftime(pickup_at, '%a') AS pickup_day_name,
    (floor(epoch(dropoff_at) / 60) - floor(epoch(pickup_at) / 60))::BIGINT AS trip_duration_minutes,
    passenger_count, trip_distance, rate_code_id, payment_type, pickup_location_id,
    origin.borough AS pickup_borough, origin.zone AS pickup_zone, origin.service_zone AS pickup_service_zone,
    dropoff_location_id,
    goal.borough AS dropoff_borough, goal.zone AS dropoff_zone, goal.service_zone AS dropoff_service_zone,
    fare_amount, extra_amount, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
    airport_fee, total_amount,
    CASE WHEN fare_amount <> 0 THEN tip_amount / fare_amount END AS tip_pct_of_fare,
    CASE WHEN trip_distance <> 0 THEN total_amount / trip_distance END AS revenue_per_mile,
    (origin.is_airport OR goal.is_airport) IS TRUE AS is_airport_trip, source_file, source_row_number, loaded_at
FROM located
