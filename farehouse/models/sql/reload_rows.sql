-- Every row of the next batch, typed and marked as valid or not.
WITH loaded AS (FROM trip_reloads), typed AS ($staged_names)
FROM ($marked_rows)
