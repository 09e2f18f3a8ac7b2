-- The fact by file: unchanged by a stopped merge, and merged after a restart and a replay.
WITH merged AS ($trip_fact_merge),
phases AS (
    SELECT 'stopped' AS phase, * FROM ($trip_fact)
    UNION ALL SELECT 'restarted', * FROM merged
    UNION ALL SELECT 'replayed', * FROM merged
)
SELECT phase, source_file, count() AS trip_count, count(DISTINCT trip_id) AS distinct_trips,
    fsum(total_amount) AS gross_revenue, max(loaded_at) AS last_loaded_at
FROM phases
GROUP BY ALL
