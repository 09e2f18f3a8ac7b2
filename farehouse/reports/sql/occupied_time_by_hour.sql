-- Each trip cut into the clock hours of the first quarter of 2024 that it overlaps.
WITH pieces AS (
    SELECT *, unnest(range(
        greatest(pickup_hour, TIMESTAMP '2024-01-01'), least(dropoff_at, TIMESTAMP '2024-04-01'), INTERVAL 1 HOUR
    )) AS hour_start
    FROM ($trip_fact)
),
measured AS (
    SELECT *, epoch_us(least(dropoff_at, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(pickup_at, hour_start))
        AS micros
    FROM pieces
)
SELECT hour_start, pickup_borough, count() AS active_trips, sum(micros) / 1e6 AS occupied_seconds,
    sum(micros::HUGEINT * greatest(coalesce(passenger_count, 0), 0)) / 1e6 AS passenger_seconds,
    occupied_seconds / 3600 AS avg_trips_in_progress
FROM measured
GROUP BY hour_start, pickup_borough
