-- The trips with both ends in the zone list.
SELECT pickup_location_id AS source, dropoff_location_id AS target, trip_duration_minutes
FROM ($trip_fact)
WHERE source IN (SELECT locationid FROM zone_lookup) AND target IN (SELECT locationid FROM zone_lookup)
