-- Trips and revenue per pickup borough.
SELECT pickup_borough, count() AS trip_count, fsum(total_amount) AS gross_revenue, round(100 * gross_revenue) AS cents
FROM ($trip_fact)
GROUP BY pickup_borough
