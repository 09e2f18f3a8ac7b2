-- That share as a percentage, rounded again to two decimals.
SELECT * EXCLUDE (millionths), ((millionths + 50) // 100) / 100 AS airport_trip_pct
FROM ($airport_millionths)
ORDER BY ALL
