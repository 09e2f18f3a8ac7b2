-- Totals by zone, borough and month, and overall.
SELECT ['zone', 'borough', 'month', 'total'][1 + bit_count(grouping(pickup_month, pickup_borough, pickup_zone))]
        AS level,
    pickup_month, pickup_borough, pickup_zone, count() AS trip_count,
    count() FILTER (is_airport_trip) AS airport_trip_count, fsum(total_amount) AS gross_revenue
FROM (SELECT *, date_trunc('month', pickup_date)::DATE AS pickup_month FROM ($trip_fact))
GROUP BY ROLLUP (pickup_month, pickup_borough, pickup_zone)
