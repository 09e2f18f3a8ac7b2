-- Each zone's durations after dropping those beyond three standard deviations, again and again.
WITH RECURSIVE passes AS (
    SELECT pickup_location_id, count() AS trip_count, 0 AS rounds, list(trip_duration_minutes) AS kept
    FROM ($trip_fact)
    GROUP BY pickup_location_id
    UNION ALL
    SELECT pickup_location_id, trip_count, rounds + 1, [x FOR x IN kept IF abs(x - mean) <= 3 * spread]
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS spread FROM passes)
    WHERE greatest(list_max(kept) - mean, mean - list_min(kept)) > 3 * spread
)
SELECT DISTINCT ON (pickup_location_id) pickup_location_id, trip_count, len(kept) AS kept_trips, rounds,
    list_min(kept) AS min_minutes, list_max(kept) AS max_minutes, list_avg(kept) AS mean_minutes,
    list_stddev_samp(kept) AS stddev_minutes
FROM passes
ORDER BY rounds DESC
