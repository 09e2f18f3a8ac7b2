"""Revenue, demand, airport, tipping, route and utilization reports."""
