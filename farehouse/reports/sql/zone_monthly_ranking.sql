-- Zones ranked within their borough and month, beside the calendar month before.
WITH ranked AS (
    SELECT date_trunc('month', pickup_date)::DATE AS pickup_month, pickup_borough, pickup_zone, count() AS trip_count,
        fsum(total_amount) AS gross_revenue,
        (rank() OVER (PARTITION BY pickup_month, pickup_borough ORDER BY round(100 * gross_revenue) DESC))::INT
            AS revenue_rank
    FROM ($trip_fact)
    GROUP BY pickup_month, pickup_borough, pickup_zone
)
SELECT ranked.*, earlier.revenue_rank AS previous_rank, earlier.gross_revenue AS previous_revenue,
    ranked.gross_revenue / nullif(earlier.gross_revenue, 0) AS revenue_ratio
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.pickup_month + INTERVAL 1 MONTH = ranked.pickup_month
    AND earlier.pickup_borough IS NOT DISTINCT FROM ranked.pickup_borough
    AND earlier.pickup_zone IS NOT DISTINCT FROM ranked.pickup_zone
