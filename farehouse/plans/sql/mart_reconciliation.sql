-- Each date's trips and revenue after the merge, beside those that the marts show from before it.
WITH states AS (
    SELECT true AS is_merged, * FROM ($trip_fact_merge) UNION ALL SELECT false, * FROM ($trip_fact)
),
dates AS (
    SELECT pickup_date, count() FILTER (is_merged) AS new_trips, count() FILTER (NOT is_merged) AS old_trips,
        round(100 * fsum(if(is_merged, total_amount, 0)))::BIGINT AS new_cents,
        round(100 * fsum(if(is_merged, 0, total_amount)))::BIGINT AS old_cents
    FROM states
    GROUP BY ALL
)
SELECT pickup_date, new_trips AS fact_trips, old_trips AS daily_trips, old_trips AS hourly_trips,
    new_cents AS fact_revenue_cents, old_cents AS daily_revenue_cents, old_cents AS hourly_revenue_cents,
    new_trips = old_trips AND new_cents = old_cents AS consistent
FROM dates
