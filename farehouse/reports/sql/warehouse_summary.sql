-- Table sizes, the range of pickup dates and the revenue, as text.
WITH fact AS ($trip_fact),
figures AS (
    SELECT (SELECT count() FROM trip_records) AS raw_yellow_taxi_trips, count() AS fct_taxi_trips,
        count(DISTINCT (pickup_date, pickup_borough, pickup_zone)) AS mart_daily_revenue,
        count(DISTINCT (pickup_hour, pickup_location_id)) AS agg_hourly_zone_demand,
        format('{} to {}', min(pickup_date), max(pickup_date)) AS pickup_date_range,
        round(sum(total_amount::DECIMAL(24, 8)), 2) AS gross_revenue
    FROM fact
)
FROM (SELECT COLUMNS(*)::VARCHAR FROM figures) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
