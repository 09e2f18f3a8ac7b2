-- Trips by weekday and hour of day.
SELECT pickup_day_name, pickup_hour_of_day, count() AS trip_count FROM ($trip_fact) GROUP BY ALL
