-- Trips in bands of five percent of tip, by borough and payment type.
WITH amounts AS (
    SELECT pickup_borough, payment_type, TRY_CAST(round(100 * fare_amount) AS BIGINT) AS fare,
        TRY_CAST(round(100 * tip_amount) AS BIGINT) AS tip
    FROM ($trip_fact)
    WHERE fare > 0 AND tip >= 0
)
SELECT pickup_borough, payment_type, least(20 * tip // fare * 5, 50)::INT AS band_pct, count() AS trip_count,
    sum(tip)::BIGINT AS tip_cents, trip_count / sum(trip_count) OVER alike AS band_share,
    sum(trip_count) OVER (alike ORDER BY band_pct) / sum(trip_count) OVER alike AS cumulative_share
FROM amounts
GROUP BY pickup_borough, payment_type, band_pct
WINDOW alike AS (PARTITION BY pickup_borough, payment_type)
