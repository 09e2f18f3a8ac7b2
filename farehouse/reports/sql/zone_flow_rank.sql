-- Where the random walk is after 200 steps, which is its long-run place to within 1e-14.
WITH RECURSIVE flows AS (SELECT source, target, count() AS trips FROM ($known_zone_trips) GROUP BY ALL),
places AS (
    SELECT locationid AS location_id, zone,
        (SELECT coalesce(sum(trips), 0)::BIGINT FROM flows WHERE source = locationid) AS outgoing_trips,
        (SELECT coalesce(sum(trips), 0)::BIGINT FROM flows WHERE target = locationid) AS incoming_trips
    FROM zone_lookup
),
moves AS MATERIALIZED (
    SELECT source, target, 0.85::DOUBLE * trips / sum(trips) OVER (PARTITION BY source) AS chance FROM flows
    UNION ALL SELECT location_id, location_id, 0 FROM places
),
walk AS (
    SELECT 0 AS step, location_id, 1 / count() OVER () AS score FROM places
    UNION ALL
    SELECT step + 1, target, sum(score * chance) + (1 - sum(sum(score * chance)) OVER ()) / count() OVER ()
    FROM walk JOIN moves ON source = location_id
    WHERE step < 200
    GROUP BY step, target
)
SELECT places.*, score FROM places JOIN walk USING (location_id) WHERE step = 200
