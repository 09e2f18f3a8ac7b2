-- Trips, revenue, travel time and speed between each two zone ids.
SELECT pickup_location_id, dropoff_location_id, count() AS trip_count, fsum(total_amount) AS gross_revenue,
    quantile_cont(trip_duration_minutes, 0.5) AS median_duration_minutes,
    quantile_cont(trip_duration_minutes, 0.9) AS p90_duration_minutes,
    fsum(trip_distance) / (sum(epoch_us(dropoff_at) - epoch_us(pickup_at)) / 3600e6) AS speed_mph,
    trip_count / sum(trip_count) OVER (PARTITION BY pickup_location_id) AS origin_share
FROM ($trip_fact)
GROUP BY pickup_location_id, dropoff_location_id
