-- The offending values among all rows loaded so far.
WITH staged AS (FROM ($history_rows) WHERE is_valid), fact AS ($trip_fact)
SELECT * EXCLUDE (offends) FROM ($tested_values) WHERE offends
