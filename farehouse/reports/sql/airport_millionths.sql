-- Airport trips by hour of day, with their share rounded to millionths in whole numbers.
SELECT pickup_hour_of_day, count() AS trip_count, count() FILTER (is_airport_trip) AS airport_trip_count,
    (2000000 * airport_trip_count + trip_count) // (2 * trip_count) AS millionths
FROM ($trip_fact)
GROUP BY pickup_hour_of_day
