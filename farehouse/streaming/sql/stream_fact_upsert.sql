-- However the rows arrive, the stream ends with the fact of all of them.
FROM ($trip_fact)
