-- The merged fact without its tax column, and with the new fee of the batch's trips.
WITH fees AS (
    SELECT DISTINCT ON (trip_id) trip_id, access_fee FROM ($reload_rows) WHERE is_valid ORDER BY loaded_at DESC
)
SELECT * EXCLUDE (mta_tax) FROM ($trip_fact_merge) LEFT JOIN fees USING (trip_id)
