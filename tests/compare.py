"""Helpers for comparing a job's result with its SQL definition or with expected rows."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.sources.tables import SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(pattern)).create_view(name)
        return pa.table(conn.sql(statement))


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Convert a result to tuples, sorted deterministically by value."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates, with floats within ``tolerance``."""
    actual, expected = (
        (
            to_sorted_tuples(rows)
            if isinstance(rows, DataFrame | pa.Table)
            else sort_rows(rows)
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (a, e)
        for a, e in zip(actual, expected)
        if a != e and not _rows_close(a, e, tolerance)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert _schema_signature(actual) == _schema_signature(expected), (
        _schema_signature(actual),
        _schema_signature(expected),
    )
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as ``explain`` prints it."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_distributed(df: DataFrame) -> None:
    """Assert that the plan has no cross join, row-at-a-time Python UDF or single-partition sort."""
    plan = get_physical_plan(df)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan), plan
    assert not re.search(r"- Sort .*\n.*Exchange SinglePartition", plan), plan


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _rows_close(left: tuple, right: tuple, tolerance: float) -> bool:
    def values_close(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    return len(left) == len(right) and all(map(values_close, left, right))
