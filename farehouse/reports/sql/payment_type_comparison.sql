-- Volume, revenue and tipping by payment type.
SELECT payment_type, count() AS trip_count, trip_count / sum(trip_count) OVER () AS trip_share,
    fsum(total_amount) AS gross_revenue, sum(tip_amount) AS tip_revenue, favg(total_amount) AS avg_total_amount,
    favg(trip_distance) AS avg_trip_distance, avg(tip_pct_of_fare) AS avg_tip_pct_of_fare,
    count() FILTER (isfinite(tip_amount) AND tip_amount > 0) / trip_count AS tipped_share
FROM ($trip_fact)
GROUP BY payment_type
