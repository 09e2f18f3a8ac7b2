-- Revenue and trips by date, with the unweighted mean of the zones' revenue per mile.
SELECT pickup_date, fsum(gross_revenue) AS gross_revenue, sum(trip_count)::BIGINT AS trip_count,
    favg(avg_revenue_per_mile) AS avg_revenue_per_mile
FROM ($daily_revenue_mart)
GROUP BY ALL
ORDER BY ALL
