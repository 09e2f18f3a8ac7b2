-- The fact with the gap in cents between each trip's total and its charges.
SELECT *,
    list_sum([
        if(isfinite(amount), round(100 * amount), 0)
        FOR amount IN [
            total_amount, -fare_amount, -extra_amount, -mta_tax, -tip_amount, -tolls_amount,
            -improvement_surcharge, -congestion_surcharge, -airport_fee
        ]
    ])::BIGINT AS gap
FROM ($trip_fact)
