-- The failures of each declared test in the models of `staged` and `fact`.
SELECT model, test, column_name,
    sum(if(offends, if(test IN ('not_null', 'relationships'), row_count, 1), 0))::BIGINT AS failures,
    failures = 0 AS passed
FROM ($tested_values)
GROUP BY model, test, column_name
