-- All boroughs by revenue, with their shares.
SELECT pickup_borough, trip_count, gross_revenue, (rank() OVER richest_first)::INT AS revenue_rank,
    gross_revenue / nullif(sum(gross_revenue) OVER (), 0) AS revenue_share,
    sum(gross_revenue) OVER richest_first / nullif(sum(gross_revenue) OVER (), 0) AS cumulative_share
FROM ($borough_totals)
WINDOW richest_first AS (ORDER BY cents DESC)
