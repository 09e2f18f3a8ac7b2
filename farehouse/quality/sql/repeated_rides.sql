-- Every trip of a ride but its first.
SELECT trip_id, first(trip_id) OVER ride AS original_trip_id, source_file = first(source_file) OVER ride AS same_file,
    count() OVER ride AS ride_trips, total_amount
FROM ($trip_fact)
WINDOW ride AS (
    PARTITION BY vendor_id, pickup_at, dropoff_at, pickup_location_id, dropoff_location_id, trip_distance, total_amount
    ORDER BY source_file, source_row_number ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY trip_id <> original_trip_id
