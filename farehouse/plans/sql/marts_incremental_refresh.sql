-- The daily mart of the merged fact, marking the dates of the batch's trips and of those that they overwrite.
WITH fact AS ($trip_fact_merge),
incoming AS ($reload_fact),
touched AS (
    SELECT pickup_date FROM incoming
    UNION SELECT pickup_date FROM ($trip_fact) WHERE trip_id IN (SELECT trip_id FROM incoming)
)
SELECT *, pickup_date IN (FROM touched) AS refreshed FROM ($daily_revenue)
