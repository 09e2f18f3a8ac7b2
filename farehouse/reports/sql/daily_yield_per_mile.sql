-- Each date's revenue over its miles, beside the dashboard's mean of zone means.
SELECT pickup_date, count() AS trip_count, fsum(total_amount) AS gross_revenue, fsum(trip_distance) AS miles,
    avg_revenue_per_mile AS mean_of_zone_means, fsum(total_amount) / nullif(miles, 0) AS revenue_per_mile
FROM ($trip_fact) JOIN ($daily_revenue_trend) USING (pickup_date)
GROUP BY pickup_date, avg_revenue_per_mile
