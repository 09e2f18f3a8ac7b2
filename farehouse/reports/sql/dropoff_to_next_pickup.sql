-- The waits of up to an hour from a dropoff to the next pickup in its zone.
WITH fact AS ($trip_fact),
waits AS (
    SELECT arriving.dropoff_location_id AS location_id, hour(arriving.dropoff_at)::INT AS dropoff_hour_of_day,
        (epoch_us(leaving.pickup_at) - epoch_us(arriving.dropoff_at)) / 1e6 AS seconds
    FROM fact AS arriving
    ASOF LEFT JOIN fact AS leaving
        ON leaving.pickup_location_id = arriving.dropoff_location_id AND leaving.pickup_at > arriving.dropoff_at
    WHERE arriving.dropoff_location_id IS NOT NULL
)
SELECT location_id, dropoff_hour_of_day, count() AS dropoffs, count() FILTER (seconds <= 3600) AS matched_dropoffs,
    favg(seconds) FILTER (seconds <= 3600) AS avg_wait_seconds,
    max(seconds) FILTER (seconds <= 3600) AS max_wait_seconds
FROM waits
GROUP BY ALL
