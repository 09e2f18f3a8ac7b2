-- The fares more than three interquartile ranges outside the quartiles of a route with ten trips.
WITH fares AS (
    SELECT trip_id, pickup_location_id, dropoff_location_id, round(100 * fare_amount)::BIGINT AS fare_cents
    FROM ($trip_fact)
    WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL AND isfinite(fare_amount)
)
SELECT *, count() OVER route AS route_trips, quantile_cont(fare_cents, 0.25) OVER route AS q1_cents,
    quantile_cont(fare_cents, 0.75) OVER route AS q3_cents, if(fare_cents < q1_cents, 'low', 'high') AS side
FROM fares
WINDOW route AS (PARTITION BY pickup_location_id, dropoff_location_id)
QUALIFY route_trips >= 10 AND greatest(q1_cents - fare_cents, fare_cents - q3_cents) > 3 * (q3_cents - q1_cents)
