-- The daily mart of `fact`.
SELECT
    pickup_date,
    pickup_borough,
    pickup_zone,
    count() AS trip_count,
    count() FILTER (is_airport_trip) AS airport_trip_count,
    sum(total_amount) AS gross_revenue,
    sum(fare_amount) AS fare_revenue,
    sum(tip_amount) AS tip_revenue,
    avg(tip_pct_of_fare) AS avg_tip_pct_of_fare,
    avg(trip_distance) AS avg_trip_distance,
    avg(trip_duration_minutes) AS avg_trip_duration_minutes,
    avg(revenue_per_mile) AS avg_revenue_per_mile
FROM fact
GROUP BY ALL
