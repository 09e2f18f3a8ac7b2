-- The mean tip rate of the known zones with 30 rated trips, and its z-score among them.
WITH rated AS (
    SELECT pickup_location_id, pickup_borough, pickup_zone, count() AS rated_trips, favg(tip_pct_of_fare) AS rate
    FROM ($trip_fact)
    WHERE isfinite(tip_pct_of_fare) AND pickup_location_id IN (SELECT locationid FROM zone_lookup)
    GROUP BY ALL
    HAVING rated_trips >= 30
)
SELECT * RENAME (rate AS avg_tip_pct_of_fare),
    if(stddev_samp(rate) OVER () > 1e-12, (rate - avg(rate) OVER ()) / stddev_samp(rate) OVER (), NULL) AS z_score,
    (z_score > 2) IS TRUE AS is_high
FROM rated
