"""Helpers for comparing results regardless of row order, with a tolerance for floating-point values."""

from collections.abc import Mapping
from contextlib import redirect_stdout
from io import StringIO

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from parwatch import schemas

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-12
ZSCORE_TOLERANCE = 1e-6


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.INPUT_TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerances: Mapping[str, float] | None = None,
) -> None:
    """Assert that both inputs have the same column names, column types and rows, ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        default_atol = ZSCORE_TOLERANCE if "zscore" in name else ABSOLUTE_TOLERANCE
        mismatches = np.flatnonzero(
            ~_compare_values(
                actual[name], expected[name], (tolerances or {}).get(name, default_atol)
            )
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as "
            f"{actual.take(mismatches[:2]).to_pylist()} instead of {expected.take(mismatches[:2]).to_pylist()}"
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace("large_", "")) for field in table.schema
    ]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by exact-valued columns first, so floating-point error in computed columns cannot reorder rows."""
    sort_columns = sorted(
        table.column_names,
        key=lambda name: pa.types.is_floating(table[name].type) and name != "price",
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


def _compare_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> np.ndarray:
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return both_null | np.isclose(
            actual.to_numpy(),
            expected.to_numpy(),
            rtol=RELATIVE_TOLERANCE,
            atol=tolerance,
        )
    return both_null | pc.equal(actual, expected).fill_null(False).to_numpy()
