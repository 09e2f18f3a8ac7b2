-- The trips that chains of small clock drifts connect with others.
WITH RECURSIVE rides AS (
    SELECT trip_id, epoch_us(pickup_at) AS pickup, epoch_us(dropoff_at) AS dropoff,
        dense_rank() OVER (
            ORDER BY vendor_id, pickup_location_id, dropoff_location_id, trip_distance, total_amount
        ) AS kind
    FROM ($trip_fact)
),
links AS (
    SELECT a.trip_id, b.trip_id AS other
    FROM rides AS a JOIN rides AS b USING (kind)
    WHERE greatest(abs(a.pickup - b.pickup), abs(a.dropoff - b.dropoff)) <= 60e6 AND a.trip_id <> b.trip_id
),
reached AS (
    FROM links
    UNION
    SELECT reached.trip_id, links.other FROM reached JOIN links ON links.trip_id = reached.other
)
SELECT trip_id, min(other) AS group_id, count() AS group_size FROM reached GROUP BY ALL
