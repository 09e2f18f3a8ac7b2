-- Each date's trips and cents. The reversals of a charge take back its repeats first, and then its rides.
WITH latest AS (SELECT DISTINCT ON (trip_id) * FROM ($history_rows) ORDER BY is_valid DESC, loaded_at DESC),
charges AS (
    SELECT *, trip_id IN (SELECT trip_id FROM ($repeated_rides)) AS is_repeat, dense_rank() OVER (
        ORDER BY vendor_id, pickup_at, dropoff_at, pickup_location_id, dropoff_location_id, abs(total_amount)
    ) AS charge
    FROM latest
    WHERE is_valid OR total_amount < 0
),
judged AS (
    SELECT pickup_at::DATE AS pickup_date, is_valid, TRY_CAST(round(100 * total_amount) AS BIGINT) AS cents,
        CASE
            WHEN row_number() OVER (PARTITION BY charge, is_valid ORDER BY is_repeat DESC)
                <= count() FILTER (NOT is_valid) OVER (PARTITION BY charge) THEN 'reversed'
            WHEN is_repeat THEN 'repeated'
            ELSE 'net'
        END AS kind
    FROM charges
)
SELECT pickup_date, count() AS gross_trips, sum(cents)::BIGINT AS gross_cents,
    count() FILTER (kind = 'reversed') AS reversed_trips,
    sum(if(kind = 'reversed', cents, 0))::BIGINT AS reversed_cents,
    count() FILTER (kind = 'repeated') AS repeated_trips,
    sum(if(kind = 'repeated', cents, 0))::BIGINT AS repeated_cents,
    count() FILTER (kind = 'net') AS net_trips,
    sum(if(kind = 'net', cents, 0))::BIGINT AS net_cents
FROM judged
WHERE is_valid
GROUP BY pickup_date
