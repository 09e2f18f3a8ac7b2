-- The test results of each model of the raw records, and whether they let the summary out.
WITH staged AS ($staging_trips),
fact AS ($trip_fact_from_raw),
results AS (
    SELECT model, count() AS tests_run, count() FILTER (NOT passed) AS tests_failed, sum(failures)::BIGINT AS failures
    FROM ($test_report)
    GROUP BY ALL
)
SELECT results.*, row_count, max(failures) OVER () = 0 AS summary_released
FROM results JOIN ($model_build) USING (model)
