-- The test report of all rows loaded so far.
WITH staged AS (FROM ($history_rows) WHERE is_valid), fact AS ($trip_fact)
FROM ($test_report)
