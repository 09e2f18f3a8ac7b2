-- The airport share of each hour of the day, to six decimals.
SELECT * EXCLUDE (millionths), millionths / 1e6 AS airport_trip_share FROM ($airport_millionths) ORDER BY ALL
