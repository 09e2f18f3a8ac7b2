-- Dropoffs against pickups per zone and clock hour, with the balance since midnight.
WITH ends AS (
    SELECT unnest([pickup_location_id, dropoff_location_id]) AS location_id,
        time_bucket(INTERVAL 1 HOUR, unnest([pickup_at, dropoff_at])) AS hour_start, unnest([-1, 1]) AS cabs
    FROM ($trip_fact)
)
SELECT location_id, hour_start, count() FILTER (cabs < 0) AS pickups, count() FILTER (cabs > 0) AS dropoffs,
    dropoffs - pickups AS net_inflow,
    (sum(net_inflow) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_balance
FROM ends
GROUP BY location_id, hour_start
