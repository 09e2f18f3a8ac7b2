-- However the rows arrive, the stream ends with the hourly mart of all of them.
FROM ($hourly_zone_demand_mart)
