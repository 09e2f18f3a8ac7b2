-- The 20 zones with the most revenue in whole cents.
WITH fact AS ($trip_fact)
SELECT pickup_borough, pickup_zone, gross_revenue, trip_count, gross_revenue / trip_count AS revenue_per_trip
FROM ($zone_totals)
ORDER BY cents DESC, pickup_borough NULLS LAST, pickup_zone NULLS LAST
LIMIT 20
