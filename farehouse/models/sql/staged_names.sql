-- The flat rows of `loaded` under their staged names and types.
SELECT *
    REPLACE (TRY_CAST(round(passenger_count) AS BIGINT) AS passenger_count)
    RENAME (
        vendorid AS vendor_id, tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at,
        pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, extra AS extra_amount
    ),
    TRY_CAST(round(ratecodeid) AS BIGINT) AS rate_code_id
FROM loaded
