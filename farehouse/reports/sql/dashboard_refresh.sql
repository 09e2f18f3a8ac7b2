-- The five data sets of the dashboard, one after the other.
SELECT panel, pickup_date, pickup_day_name, pickup_hour_of_day, pickup_borough, pickup_zone, trip_count, gross_revenue,
    airport_trip_pct
FROM (
    SELECT 'kpi_summary' AS panel, * FROM ($kpi_summary)
    UNION ALL BY NAME SELECT 'daily_revenue_trend' AS panel, * FROM ($daily_revenue_trend)
    UNION ALL BY NAME SELECT 'weekday_hour_demand' AS panel, * FROM ($weekday_hour_demand)
    UNION ALL BY NAME SELECT 'top_zones_by_trips' AS panel, * FROM ($top_zones_by_trips)
    UNION ALL BY NAME SELECT 'airport_pct_by_hour' AS panel, * FROM ($airport_pct_by_hour)
)
