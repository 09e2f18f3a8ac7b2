-- The hourly mart of `fact`.
SELECT
    pickup_hour,
    pickup_date,
    pickup_hour_of_day,
    pickup_day_name,
    pickup_location_id,
    pickup_borough,
    pickup_zone,
    count() AS trip_count,
    sum(total_amount) AS gross_revenue,
    avg(total_amount) AS avg_total_amount,
    avg(trip_distance) AS avg_trip_distance,
    avg(trip_duration_minutes) AS avg_trip_duration_minutes,
    count() FILTER (is_airport_trip) AS airport_trip_count
FROM fact
GROUP BY ALL
