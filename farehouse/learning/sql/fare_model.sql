-- The least-squares tariff of each borough: the price per minute is fitted to what distance leaves unexplained.
WITH metered AS (
    SELECT pickup_borough, fare_amount AS fare, trip_distance AS miles, trip_duration_minutes AS minutes
    FROM ($trip_fact)
    WHERE rate_code_id = 1 AND isfinite(fare) AND fare > 0 AND miles > 0 AND minutes BETWEEN 1 AND 180
),
unexplained AS (
    SELECT *, minutes - regr_slope(minutes, miles) OVER (PARTITION BY pickup_borough) * miles AS delay FROM metered
),
timed AS (
    SELECT *,
        CASE WHEN min(miles) OVER borough < max(miles) OVER borough AND var_pop(delay) OVER borough > 1e-12
        THEN regr_slope(fare, delay) OVER borough END AS per_minute
    FROM unexplained
    WINDOW borough AS (PARTITION BY pickup_borough)
),
fitted AS (
    SELECT *, regr_slope(fare - per_minute * minutes, miles) OVER borough AS per_mile,
        regr_intercept(fare - per_minute * minutes, miles) OVER borough AS base_fare
    FROM timed
    WINDOW borough AS (PARTITION BY pickup_borough)
)
SELECT pickup_borough, count() AS trip_count, base_fare, per_mile, per_minute,
    sqrt(avg((fare - base_fare - per_mile * miles - per_minute * minutes) ^ 2)) AS rmse
FROM fitted
GROUP BY ALL
HAVING count() >= 100
