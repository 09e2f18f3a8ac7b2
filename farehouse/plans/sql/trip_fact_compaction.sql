-- Compaction leaves the merged fact as it was.
FROM ($trip_fact_merge)
