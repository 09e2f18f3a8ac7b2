-- The faults of each edition of the zone list.
SELECT fetched_at, count(line_number) AS zone_rows, zone_rows - count(location_id) AS null_ids,
    zone_rows - count(borough) AS null_boroughs, zone_rows - count(zone) AS null_zones,
    count(DISTINCT location_id) FILTER (uses > 1) AS repeated_ids,
    count(DISTINCT borough) FILTER (
        borough NOT IN ('Aldmere', 'Brenwick', 'Corvale', 'Dunholt', 'Esker Isle', 'FLX', 'Unknown', 'N/A')
    ) AS unlisted_boroughs,
    null_ids + null_boroughs + null_zones + repeated_ids + unlisted_boroughs = 0 AS passed
FROM zone_files
LEFT JOIN (
    SELECT *, count() OVER (PARTITION BY fetched_at, location_id) AS uses FROM ($zone_file_lines)
) USING (fetched_at)
GROUP BY fetched_at
