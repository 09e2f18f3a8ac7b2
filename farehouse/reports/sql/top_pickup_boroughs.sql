-- The five boroughs with the most pickups.
SELECT pickup_borough, trip_count, cents / 100 AS gross_revenue
FROM ($borough_totals)
ORDER BY trip_count DESC, pickup_borough NULLS LAST
LIMIT 5
