-- One sweep over all pickups, dropoffs and midnights, read off for each day of the first quarter of 2024.
WITH steps AS (
    SELECT unnest([pickup_at, dropoff_at]) AS moment, unnest([1, -1]) AS step FROM ($trip_fact)
    UNION ALL SELECT unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 DAY)), 0
),
levels AS (SELECT moment, (sum(sum(step)) OVER (ORDER BY moment))::BIGINT AS trips FROM steps GROUP BY moment)
SELECT moment::DATE AS service_date, first(trips ORDER BY moment) AS trips_at_midnight, max(trips) AS peak_trips,
    first(moment ORDER BY trips DESC, moment) AS peak_at
FROM levels
WHERE moment::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY ALL
