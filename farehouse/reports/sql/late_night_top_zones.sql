-- The 20 zones with the most pickups before six in the morning.
WITH fact AS (FROM ($trip_fact) WHERE pickup_at::TIME < TIME '06:00:00')
SELECT pickup_borough, pickup_zone, trip_count AS late_night_trips, gross_revenue
FROM ($zone_totals)
ORDER BY trip_count DESC, pickup_borough NULLS LAST, pickup_zone NULLS LAST
LIMIT 20
