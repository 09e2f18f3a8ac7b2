-- The trip keys whose latest load holds several different valid records.
WITH raw AS (FROM raw_trips UNION ALL BY NAME FROM raw_trips_legacy),
latest_load AS (
    SELECT *, count() OVER (PARTITION BY trip_id) AS staged_rows
    FROM ($parsed_rows)
    WHERE is_valid
    QUALIFY rank() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC NULLS FIRST) = 1
)
SELECT trip_id, source_file, loaded_at, staged_rows, count(DISTINCT src) AS distinct_records,
    count(DISTINCT src) - 1 AS lost_trips
FROM latest_load
GROUP BY ALL
HAVING lost_trips > 0
