-- The best way from each airport to each zone, extended by a leg for as long as that improves any.
WITH RECURSIVE routes AS MATERIALIZED (
    SELECT source, target, median(trip_duration_minutes) AS leg_minutes
    FROM ($known_zone_trips)
    WHERE source <> target
    GROUP BY ALL
    HAVING count() >= 3
),
ways (origin, place, best) USING KEY (origin, place) AS (
    SELECT location_id, location_id, {minutes: 0::DOUBLE, legs: 0} FROM ($zone_dimension) WHERE is_airport
    UNION ALL
    SELECT ways.origin, target, min({minutes: ways.best.minutes + leg_minutes, legs: ways.best.legs + 1}) AS found
    FROM ways
    JOIN routes ON source = ways.place
    LEFT JOIN recurring.ways AS known ON known.origin = ways.origin AND known.place = target
    GROUP BY ways.origin, target, known.best
    HAVING known.best IS NULL OR found < known.best
)
SELECT origin AS airport_location_id, place AS location_id, best.minutes, best.legs FROM ways
