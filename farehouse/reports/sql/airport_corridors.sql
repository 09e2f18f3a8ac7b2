-- The airport trips between each two zone names.
WITH airports AS (SELECT zone FROM ($zone_dimension) WHERE is_airport)
SELECT pickup_borough, pickup_zone, dropoff_borough, dropoff_zone,
    if(
        pickup_zone IN (FROM airports),
        if(dropoff_zone IN (FROM airports), 'between_airports', 'from_airport'),
        'to_airport'
    ) AS direction,
    count() AS trip_count, fsum(total_amount) AS gross_revenue, favg(total_amount) AS avg_total_amount,
    favg(trip_distance) AS avg_trip_distance, favg(trip_duration_minutes) AS avg_trip_duration_minutes,
    trip_count / sum(trip_count) OVER () AS corridor_share
FROM ($trip_fact)
WHERE is_airport_trip
GROUP BY pickup_borough, pickup_zone, dropoff_borough, dropoff_zone
