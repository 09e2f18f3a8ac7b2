-- Trips and revenue of `fact` per pickup zone name.
SELECT pickup_borough, pickup_zone, count() AS trip_count, fsum(total_amount) AS gross_revenue,
    round(100 * gross_revenue) AS cents
FROM fact
GROUP BY pickup_borough, pickup_zone
