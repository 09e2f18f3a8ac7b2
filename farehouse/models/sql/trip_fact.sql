-- The fact of all rows loaded so far.
WITH marked AS ($history_rows)
FROM ($fact_rows)
