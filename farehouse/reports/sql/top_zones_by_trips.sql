-- The 20 zones with the most pickups.
WITH fact AS ($trip_fact)
SELECT pickup_borough, pickup_zone, trip_count, cents / 100 AS gross_revenue
FROM ($zone_totals)
ORDER BY trip_count DESC, pickup_borough NULLS LAST, pickup_zone NULLS LAST
LIMIT 20
