-- Every value that a declared test looks at in the models of `staged` and `fact`, and whether it offends.
WITH dimension AS ($zone_dimension),
declared (model, test, names) AS (
    VALUES
        ('stg_yellow_taxi_trips', 'not_null', 'trip_id pickup_at dropoff_at pickup_location_id dropoff_location_id'),
        ('stg_yellow_taxi_trips', 'accepted_values', 'payment_type'),
        ('stg_taxi_zones', 'not_null', 'location_id borough zone'),
        ('stg_taxi_zones', 'unique', 'location_id'),
        ('dim_zones', 'not_null', 'location_id'),
        ('dim_zones', 'unique', 'location_id'),
        ('dim_zones', 'accepted_values', 'borough'),
        ('fct_taxi_trips', 'not_null', 'trip_id pickup_date total_amount pickup_location_id dropoff_location_id'),
        ('fct_taxi_trips', 'unique', 'trip_id'),
        ('fct_taxi_trips', 'relationships', 'pickup_location_id dropoff_location_id'),
        ('mart_daily_revenue', 'not_null', 'pickup_date trip_count'),
        ('agg_hourly_zone_demand', 'not_null', 'pickup_hour pickup_location_id trip_count')
),
records AS (
    SELECT 'stg_yellow_taxi_trips' AS model, to_json(staged) AS record FROM staged
    UNION ALL SELECT unnest(['stg_taxi_zones', 'dim_zones']), to_json(dimension) FROM dimension
    UNION ALL SELECT 'fct_taxi_trips', to_json(fact) FROM fact
    UNION ALL SELECT 'mart_daily_revenue', to_json(mart) FROM ($daily_revenue) AS mart
    UNION ALL SELECT 'agg_hourly_zone_demand', to_json(mart) FROM ($hourly_demand) AS mart
),
counted AS (
    SELECT model, test, column_name, record ->> column_name AS value, count(record) AS row_count,
        min(record ->> 'source_file') AS first_source_file
    FROM (SELECT model, test, unnest(split(names, ' ')) AS column_name FROM declared) LEFT JOIN records USING (model)
    GROUP BY ALL
)
SELECT *,
    row_count > 0 AND CASE
        WHEN value IS NULL OR test = 'not_null' THEN value IS NULL AND test = 'not_null'
        WHEN test = 'unique' THEN row_count > 1
        WHEN test = 'relationships' THEN value NOT IN (SELECT location_id::VARCHAR FROM dimension)
        WHEN column_name = 'payment_type' THEN value NOT IN ('0', '1', '2', '3', '4', '5', '6')
        ELSE value NOT IN ('Aldmere', 'Brenwick', 'Corvale', 'Dunholt', 'Esker Isle', 'FLX', 'Unknown', 'N/A')
    END AS offends
FROM counted
