"""Shared test helpers for collecting results, inspecting query plans and comparing results against DuckDB."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from feedloom.sources.feeds import SCHEMAS

# Floating-point sums and averages vary slightly with summation order, so compare them with a tolerance.
_SUMMED_COLUMNS = {"amount_sum", "revenue", "avg_amount"}


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet feeds in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(df: DataFrame, data_dir: Path | str, sql: str) -> None:
    """Assert that ``df`` equals the SQL result as a multiset, comparing only the columns the SQL returns."""
    expected = run_sql(data_dir, sql)
    actual = df.toArrow()
    exact_columns = [
        name for name in expected.column_names if name not in _SUMMED_COLUMNS
    ]
    actual_rows = _normalize_rows(actual.select(exact_columns))
    expected_rows = _normalize_rows(expected.select(exact_columns))
    surplus = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert (
        not surplus and not missing
    ), f"{exact_columns}\nsurplus: {list(surplus)[:3]}\nmissing: {list(missing)[:3]}"
    for name in _SUMMED_COLUMNS.intersection(expected.column_names):
        expected_by_row = dict(zip(expected_rows, expected[name].to_pylist()))
        for row, value in zip(actual_rows, actual[name].to_pylist()):
            assert abs(value - expected_by_row[row]) <= 1e-9 * abs(
                expected_by_row[row]
            ), (name, row)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps as timezone-aware datetimes."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _normalize_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    values = (
        ["NaN" if value != value else value for value in column.to_pylist()]
        for column in columns
    )
    return list(zip(*values))
