-- Every row loaded so far, typed and marked as valid or not.
WITH loaded AS (FROM trip_records), typed AS ($staged_names)
FROM ($marked_rows)
