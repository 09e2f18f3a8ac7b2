-- The batch's trips that are new or differ from the stored ones.
WITH versions AS (
    SELECT DISTINCT ON (is_new, trip_id) *
    FROM (SELECT false AS is_new, * FROM ($history_rows) UNION ALL BY NAME SELECT true AS is_new, * FROM ($reload_rows))
    WHERE is_valid
    ORDER BY loaded_at DESC
),
compared AS (
    SELECT trip_id,
        count(DISTINCT [COLUMNS(* EXCLUDE (
            trip_id, is_new, is_valid, source_file, source_row_number, loaded_at, ratecodeid, access_fee
        ))])
    FROM versions
    GROUP BY trip_id
),
changes AS (
    SELECT trip_id, string_agg(field, ',' ORDER BY field) AS changed_fields
    FROM compared UNPIVOT (variants FOR field IN (COLUMNS(* EXCLUDE (trip_id))))
    WHERE variants > 1
    GROUP BY trip_id
)
SELECT trip_id, fresh.source_file, if(stored.trip_id IS NULL, 'insert', 'update') AS action, changed_fields,
    stored.total_amount AS old_total_amount, fresh.total_amount AS new_total_amount
FROM (FROM versions WHERE is_new) AS fresh
LEFT JOIN (FROM versions WHERE NOT is_new) AS stored USING (trip_id)
LEFT JOIN changes USING (trip_id)
WHERE stored.trip_id IS NULL OR changed_fields IS NOT NULL
