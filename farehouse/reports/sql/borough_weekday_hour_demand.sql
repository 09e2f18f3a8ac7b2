-- Each borough's week, compared with the city's.
SELECT pickup_borough, pickup_day_name, pickup_hour_of_day, count() AS trip_count, fsum(total_amount) AS gross_revenue,
    trip_count / sum(trip_count) OVER (PARTITION BY pickup_borough) AS borough_share,
    borough_share * sum(trip_count) OVER () / sum(trip_count) OVER (PARTITION BY pickup_day_name, pickup_hour_of_day)
        AS lift
FROM ($trip_fact)
GROUP BY pickup_borough, pickup_day_name, pickup_hour_of_day
