-- The trips of each vendor and month with each kind of fault, and the share that has none.
WITH judged AS (
    SELECT vendor_id, date_trunc('month', pickup_date)::DATE AS pickup_month,
        trip_id IN (SELECT trip_id FROM ($abnormal_trip_checks)) AS abnormal, gap <> 0 AS mismatched,
        pickup_zone IS NULL OR dropoff_zone IS NULL AS unplaced, coalesce(passenger_count, 0) <= 0 AS riderless
    FROM ($total_gaps)
)
SELECT vendor_id, pickup_month, count() AS trip_count,
    count() FILTER (abnormal) AS abnormal_trips, count() FILTER (mismatched) AS mismatched_trips,
    count() FILTER (unplaced) AS unplaced_trips, count() FILTER (riderless) AS riderless_trips,
    count() FILTER (NOT (abnormal OR mismatched OR unplaced OR riderless)) / count() AS sound_share
FROM judged
GROUP BY vendor_id, pickup_month
