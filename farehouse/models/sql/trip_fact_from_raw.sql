-- The fact of the semi-structured raw records.
WITH raw AS (FROM raw_trips), marked AS ($parsed_rows)
FROM ($fact_rows)
