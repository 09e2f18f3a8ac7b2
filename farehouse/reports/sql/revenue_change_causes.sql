-- Each borough's change of revenue from the month before, split into price, volume and mix.
WITH zones AS (
    SELECT date_trunc('month', pickup_date)::DATE AS pickup_month, pickup_borough, pickup_zone, count() AS trips,
        fsum(total_amount) AS revenue
    FROM ($trip_fact)
    GROUP BY ALL
),
priced AS (
    SELECT *, max(revenue / trips) OVER (
        PARTITION BY pickup_borough, pickup_zone ORDER BY pickup_month
        RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING
    ) AS old_price
    FROM zones
),
boroughs AS (
    SELECT pickup_month, pickup_borough, sum(trips)::BIGINT AS trip_count, fsum(revenue) AS gross_revenue,
        coalesce(fsum(revenue - trips * old_price), 0) AS price_effect
    FROM priced
    GROUP BY ALL
)
SELECT later.pickup_month, later.pickup_borough, later.trip_count, later.gross_revenue,
    earlier.trip_count AS previous_trips, earlier.gross_revenue AS previous_revenue, later.price_effect,
    (later.trip_count / earlier.trip_count - 1) * earlier.gross_revenue AS volume_effect,
    later.gross_revenue - earlier.gross_revenue - later.price_effect - volume_effect AS mix_effect
FROM boroughs AS later
JOIN boroughs AS earlier
    ON earlier.pickup_month + INTERVAL 1 MONTH = later.pickup_month
    AND earlier.pickup_borough IS NOT DISTINCT FROM later.pickup_borough
