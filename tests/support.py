"""Test helpers for comparing results and running the reference SQL definitions in DuckDB."""

import importlib
import inspect
import math
import pkgutil
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from workgauge import queries
from workgauge.queries.definitions import load_definition


def get_all_queries() -> dict[str, Callable]:
    """Return all built-in query functions, keyed by name."""
    packages = [
        info.name
        for info in pkgutil.iter_modules(queries.__path__, "workgauge.queries.")
        if info.ispkg
    ]
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(
            importlib.import_module(package), inspect.isfunction
        )
        if function.__module__ == package and not name.startswith("_")
    }


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_reference_sql(data_dir: Path, query_name: str) -> pa.Table:
    """Run the named SQL definition against the tables in `data_dir` and return the result."""
    return connect_duckdb(data_dir).sql(load_definition(query_name)).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first, optionally selecting only `columns`."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(
        *[arrow_table[name].to_pylist() for name in columns or arrow_table.column_names]
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-11,
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared within `tolerance`, whose default is far smaller than any rounding step.
    """
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            _is_close(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
