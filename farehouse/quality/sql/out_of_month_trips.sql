-- Each file's trips in months other than the one in its name.
WITH dated AS (
    SELECT source_file, total_amount, strftime(pickup_at, '%Y-%m') AS pickup_month,
        nullif(regexp_extract(source_file, '\d{4}-(0[1-9]|1[0-2])'), '') AS file_month,
        count() OVER (PARTITION BY source_file) AS file_trips
    FROM ($trip_fact)
)
SELECT source_file, pickup_month, file_month,
    date_diff('month', (pickup_month || '-01')::DATE, (file_month || '-01')::DATE)::INT AS months_late,
    count() AS trip_count, fsum(total_amount) AS gross_revenue, count() / max(file_trips) AS file_share
FROM dated
WHERE pickup_month IS DISTINCT FROM file_month
GROUP BY ALL
