-- The daily mart of each trip's latest version in either table; the reissue wins a tie.
WITH fact AS (
    SELECT DISTINCT ON (trip_id) *
    FROM (SELECT false AS is_reissue, * FROM ($trip_fact) UNION ALL SELECT true, * FROM ($reload_fact))
    ORDER BY loaded_at DESC, is_reissue DESC
)
FROM ($daily_revenue)
