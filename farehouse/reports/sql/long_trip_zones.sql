-- Exact percentiles per pickup zone, and its share of the trips beyond the city's 90th percentile.
WITH fact AS ($trip_fact)
SELECT pickup_location_id, pickup_borough, pickup_zone, count() AS trip_count, favg(trip_distance) AS avg_distance,
    quantile_cont(trip_distance, 0.5) AS median_distance, quantile_cont(trip_distance, 0.9) AS p90_distance,
    quantile_cont(trip_duration_minutes, 0.5) AS median_duration_minutes,
    quantile_cont(trip_duration_minutes, 0.9) AS p90_duration_minutes,
    avg((trip_distance > (SELECT round(quantile_cont(trip_distance, 0.9), 10) FROM fact))::INT) AS long_trip_share
FROM fact
GROUP BY pickup_location_id, pickup_borough, pickup_zone
