-- The place, form and size of the six models of the raw records.
WITH fact AS ($trip_fact_from_raw)
SELECT 'stg_yellow_taxi_trips' AS model, 'TRANSFORM' AS layer, 'view' AS materialization, count() AS row_count,
    23 AS column_count
FROM ($staging_trips)
UNION ALL SELECT 'stg_taxi_zones', 'TRANSFORM', 'view', count(), 4 FROM zone_lookup
UNION ALL SELECT 'dim_zones', 'MARTS', 'table', count(), 5 FROM zone_lookup
UNION ALL SELECT 'fct_taxi_trips', 'MARTS', 'incremental', count(), 36 FROM fact
UNION ALL SELECT 'mart_daily_revenue', 'MARTS', 'table', count(), 12 FROM ($daily_revenue)
UNION ALL SELECT 'agg_hourly_zone_demand', 'MARTS', 'table', count(), 13 FROM ($hourly_demand)
