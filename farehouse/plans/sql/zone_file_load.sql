-- The lines of the newest edition.
SELECT location_id, borough, zone, service_zone
FROM ($zone_file_lines)
WHERE fetched_at = (SELECT max(fetched_at) FROM zone_files)
