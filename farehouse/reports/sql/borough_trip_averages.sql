-- Means over each borough's trips.
SELECT
    pickup_borough,
    count() AS trip_count,
    avg(fare_amount) AS avg_fare_amount,
    avg(total_amount) AS avg_total_amount,
    avg(tip_pct_of_fare) AS avg_tip_pct_of_fare,
    avg(trip_distance) AS avg_trip_distance,
    avg(trip_duration_minutes) AS avg_trip_duration_minutes,
    avg(revenue_per_mile) AS avg_revenue_per_mile
FROM ($trip_fact)
GROUP BY ALL
