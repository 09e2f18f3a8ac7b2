"""Compare results against reference output from DuckDB or plain Python."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.sources.tables import SCHEMAS
from farehouse.specs import statement


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(statement(name)).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by all columns, with floating-point columns last so that rounding errors do not drive the order."""
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, check_row_order: bool = False
) -> None:
    """Assert that schemas and rows match. Floats are compared with a tolerance; null and NaN are distinct."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    if not check_row_order:
        actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert pc.is_null(actual_col).equals(
                pc.is_null(expected_col)
            ), f"{name} has other nulls"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row = next(
                row
                for row in range(len(actual_col))
                if actual_col[row] != expected_col[row]
            )
            raise AssertionError(
                f"{name}: {actual.take([row]).to_pylist()} is not {expected.take([row]).to_pylist()}"
            )
