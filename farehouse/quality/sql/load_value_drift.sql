-- The population stability index of each load against the median load, over bands that double in width.
WITH loaded AS (FROM trip_records UNION ALL FROM trip_loads),
measured AS (
    SELECT source_file, loaded_at, unnest(['total_amount', 'trip_distance', 'trip_duration_minutes']) AS metric,
        unnest([total_amount, trip_distance, date_diff('minute', pickup_at, dropoff_at)]) AS amount
    FROM ($staged_names)
),
placed AS (
    SELECT *, unnest(range(14)) AS band,
        CASE
            WHEN amount IS NULL OR isnan(amount) THEN 13
            WHEN amount < 0 THEN 0
            WHEN amount < 1 THEN 1
            WHEN amount >= 1024 THEN 12
            ELSE 1 + length(bin(floor(amount)::BIGINT))
        END AS its_band
    FROM measured
),
banded AS (
    SELECT source_file, loaded_at, metric, band, count() AS row_count, count() FILTER (band = its_band) AS own
    FROM placed
    GROUP BY ALL
),
shares AS (
    SELECT *, (own + 0.5) / (row_count + 7) AS p,
        (median(own * 10000 // row_count) OVER (PARTITION BY metric, band) * row_count / 10000 + 0.5) / (row_count + 7) AS q,
        count() OVER (PARTITION BY metric, band) AS loads
    FROM banded
)
SELECT source_file, loaded_at, metric, row_count, if(max(loads) >= 3, sum((p - q) * ln(p / q)), NULL) AS stability_index,
    (stability_index > 0.1 + 20 / row_count) IS TRUE AS has_drifted
FROM shares
GROUP BY source_file, loaded_at, metric, row_count
