-- Each zone's day beside its own last 28 days.
WITH days AS ($daily_revenue_mart)
SELECT today.pickup_date, today.pickup_borough, today.pickup_zone, today.gross_revenue,
    fsum(past.gross_revenue) FILTER (today.pickup_date - past.pickup_date < 7) AS revenue_7d,
    fsum(past.gross_revenue) AS revenue_28d,
    sum(past.trip_count) FILTER (today.pickup_date - past.pickup_date < 7)::BIGINT AS trips_7d,
    max(past.gross_revenue) FILTER (today.pickup_date - past.pickup_date = 7) AS revenue_week_before
FROM days AS today
JOIN days AS past
    ON past.pickup_borough IS NOT DISTINCT FROM today.pickup_borough
    AND past.pickup_zone IS NOT DISTINCT FROM today.pickup_zone
    AND today.pickup_date - past.pickup_date BETWEEN 0 AND 27
GROUP BY ALL
