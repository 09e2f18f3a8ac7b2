-- The zone hours of the first quarter of 2024 that lie far from the same hour of its twelve other weeks.
WITH grid AS (
    SELECT locationid AS pickup_location_id,
        unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 HOUR)) AS pickup_hour
    FROM zone_lookup
),
counted AS (
    SELECT pickup_location_id, pickup_hour, count(trip_id) AS trip_count
    FROM grid LEFT JOIN ($trip_fact) USING (pickup_location_id, pickup_hour)
    GROUP BY ALL
)
SELECT *, (sum(trip_count) OVER same_time_of_week - trip_count) / 12 AS expected_trips,
    (trip_count - expected_trips) / sqrt(expected_trips + 1) AS score, if(score > 0, 'spike', 'drop') AS direction
FROM counted
WINDOW same_time_of_week AS (PARTITION BY pickup_location_id, isodow(pickup_hour), hour(pickup_hour))
QUALIFY abs(score) > 4
