-- The trips whose zone columns differ when the newest edition takes the place of the zone list.
WITH restated AS (
    WITH zone_lookup AS (
        SELECT DISTINCT ON (location_id) location_id AS locationid, borough, zone, service_zone
        FROM ($zone_file_lines)
        WHERE fetched_at = (SELECT max(fetched_at) FROM zone_files)
        ORDER BY line_number DESC
    )
    SELECT COLUMNS('trip_id|_borough|_zone|is_airport_trip') FROM ($trip_fact)
),
stored AS (SELECT COLUMNS('trip_id|_borough|_zone|is_airport_trip') FROM ($trip_fact))
SELECT changed.*, stored.is_airport_trip AS was_airport_trip
FROM (FROM restated EXCEPT FROM stored) AS changed JOIN stored USING (trip_id)
