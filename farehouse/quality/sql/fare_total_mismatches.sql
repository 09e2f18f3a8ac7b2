-- The gaps in cents between totals and their charges, per vendor and payment type.
SELECT vendor_id, payment_type, count() AS trip_count, count() FILTER (gap > 0) AS over_trips,
    count() FILTER (gap < 0) AS under_trips, sum(gap)::BIGINT AS net_gap_cents, max(abs(gap)) AS max_gap_cents
FROM ($total_gaps)
GROUP BY ALL
