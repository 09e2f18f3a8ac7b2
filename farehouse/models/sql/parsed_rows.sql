-- The JSON records of `raw`, typed and marked as valid or not.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(src) THEN src ELSE '{}' END AS object FROM raw
),
converted AS (
    SELECT *,
        [
            CASE WHEN json_type(object, '/' || key) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR regexp_full_match(object ->> key, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(object ->> key AS DOUBLE) END
            FOR key IN [
                'VendorID', 'passenger_count', 'trip_distance', 'RatecodeID', 'PULocationID', 'DOLocationID',
                'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
                'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'Airport_fee'
            ]
        ] AS number,
        [
            CASE WHEN regexp_full_match(object ->> key, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
            THEN TRY_CAST(object ->> key AS TIMESTAMP) END
            FOR key IN ['tpep_pickup_datetime', 'tpep_dropoff_datetime']
        ] AS moment
    FROM objects
),
typed AS (
    SELECT whole[1] AS vendor_id, moment[1] AS pickup_at, moment[2] AS dropoff_at, whole[2] AS passenger_count,
        number[3] AS trip_distance, whole[4] AS rate_code_id, object ->> 'store_and_fwd_flag' AS store_and_fwd_flag,
        whole[5] AS pickup_location_id, whole[6] AS dropoff_location_id, whole[7] AS payment_type,
        number[8] AS fare_amount, number[9] AS extra_amount, number[10] AS mta_tax, number[11] AS tip_amount,
        number[12] AS tolls_amount, number[13] AS improvement_surcharge, number[14] AS total_amount,
        number[15] AS congestion_surcharge, number[16] AS airport_fee, source_file, source_row_number, loaded_at, src
    FROM (SELECT *, [TRY_CAST(round(n) AS BIGINT) FOR n IN number] AS whole FROM converted)
)
FROM ($marked_rows)
