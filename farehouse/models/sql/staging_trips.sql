-- The raw records that pass cleaning, repeats and older versions included.
WITH raw AS (FROM raw_trips)
SELECT trip_id, * EXCLUDE (trip_id, src, is_valid) FROM ($parsed_rows) WHERE is_valid
