-- One row per trip and failed check, with the value observed.
WITH timed AS (
    SELECT *, (epoch_us(dropoff_at) - epoch_us(pickup_at)) / 1e6 AS seconds, trip_distance * 3600 / seconds AS speed
    FROM ($trip_fact)
)
SELECT trip_id, 'fare_not_positive' AS check_name, source_file, fare_amount AS observed
FROM timed WHERE fare_amount <= 0
UNION ALL
SELECT trip_id, 'tip_above_fare', source_file, tip_amount
FROM timed WHERE tip_amount > fare_amount AND NOT isnan(tip_amount)
UNION ALL SELECT trip_id, 'zero_distance', source_file, trip_distance FROM timed WHERE trip_distance = 0
UNION ALL SELECT trip_id, 'too_short', source_file, seconds FROM timed WHERE seconds < 60
UNION ALL SELECT trip_id, 'too_long', source_file, seconds FROM timed WHERE seconds > 10800
UNION ALL SELECT trip_id, 'too_fast', source_file, speed FROM timed WHERE seconds >= 60 AND round(speed, 10) > 80
