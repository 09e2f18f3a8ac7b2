-- The fact rows of the next batch.
WITH marked AS ($reload_rows)
FROM ($fact_rows)
