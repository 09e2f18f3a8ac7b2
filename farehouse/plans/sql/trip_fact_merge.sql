-- The batch's trips, and the stored trips that it does not bring again.
WITH batch AS ($reload_fact)
FROM batch
UNION ALL
FROM ($trip_fact) AS stored ANTI JOIN batch USING (trip_id)
