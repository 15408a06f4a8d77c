"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.definitions import with_shared_ctes


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the Parquet tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB and return its rows. The query may reference the job definitions' shared CTEs."""
    with connect(folder) as connection:
        return connection.sql(with_shared_ctes(sql)).fetchall()


def assert_matches_sql(actual_df: DataFrame, folder: str, sql: str) -> int:
    """Assert that columns, types and rows (including duplicates) match the SQL result, and return the row count.

    Floats are compared with a tolerance because sums depend on the order of addition.
    """
    with connect(folder) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = actual_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_rows(actual), _rows(expected))
    return len(actual)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order. Exact matches are removed first; the rest must be within float tolerance."""
    got, wanted = Counter(map(tuple, actual)), Counter(map(tuple, expected))
    actual, expected = (
        sorted(unmatched.elements(), key=_sort_key)
        for unmatched in (got - wanted, wanted - got)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"unexpected: {actual[:3]}, missing: {expected[:3]}"


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the initial physical plan as text."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first so that floating-point error in a sum cannot reorder rows."""
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return [
        exact_values,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
