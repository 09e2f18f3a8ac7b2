-- Airport pickups in each of the four hour-long windows that hold them.
WITH placed AS (
    SELECT pickup_zone AS airport, total_amount,
        time_bucket(INTERVAL 15 MINUTES, pickup_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ($trip_fact)
    WHERE pickup_location_id IN (SELECT location_id FROM ($zone_dimension) WHERE is_airport)
)
SELECT airport, window_start, window_start + INTERVAL 1 HOUR AS window_end, count() AS pickups,
    fsum(total_amount) AS gross_revenue
FROM placed
GROUP BY ALL
