-- The top-level values of the well-formed objects in `raw`, each with the file key that its key resembles.
WITH objects AS (
    SELECT *, row_number() OVER () AS record_number, count() OVER (PARTITION BY source_file) AS file_records
    FROM raw
    WHERE json_type(if(json_valid(src), src, NULL)) = 'OBJECT'
),
file_keys AS (
    SELECT unnest([
        'VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance', 'RatecodeID',
        'store_and_fwd_flag', 'PULocationID', 'DOLocationID', 'payment_type', 'fare_amount', 'extra', 'mta_tax',
        'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'Airport_fee'
    ]) AS file_key
)
SELECT source_file, source_row_number, loaded_at, file_records, entry.key AS field, file_key,
    if(entry.type = 'VARCHAR', entry.value ->> '$', NULL) AS text,
    CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN entry.type = 'VARCHAR' THEN 'string'
    ELSE lower(entry.type) END AS value_kind
FROM objects JOIN LATERAL json_each(src) AS entry ON true LEFT JOIN file_keys ON lower(file_key) = lower(entry.key)
QUALIFY entry.id = max(entry.id) OVER (PARTITION BY record_number, entry.key)
