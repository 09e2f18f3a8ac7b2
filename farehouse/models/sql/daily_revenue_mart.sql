-- The daily mart of all rows loaded so far.
WITH fact AS ($trip_fact)
FROM ($daily_revenue)
