-- For each load that touched a date, that date's figures in a fact of only the rows loaded until then.
WITH versions AS (
    SELECT DISTINCT trip_id, loaded_at, pickup_at::DATE AS pickup_date, round(100 * total_amount)::BIGINT AS cents
    FROM ($history_rows)
    WHERE is_valid
),
spans AS (
    SELECT pickup_date, cents, loaded_at AS since,
        lead(loaded_at) OVER (PARTITION BY trip_id ORDER BY loaded_at) AS till
    FROM versions
),
loads AS (SELECT DISTINCT pickup_date, unnest([since, till]) AS loaded_at FROM spans)
SELECT pickup_date, loaded_at, count() FILTER (since = loaded_at) AS added_trips,
    count() FILTER (till = loaded_at) AS withdrawn_trips,
    sum(if(since = loaded_at, cents, if(till = loaded_at, -cents, 0)))::BIGINT AS change_cents,
    count() - withdrawn_trips AS trip_count, sum(if(till = loaded_at, 0, cents))::BIGINT AS revenue_cents
FROM loads JOIN spans USING (pickup_date)
WHERE loaded_at BETWEEN since AND coalesce(till, 'infinity')
GROUP BY pickup_date, loaded_at
