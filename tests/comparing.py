"""Test helpers for comparing Spark results with expected rows, ignoring row order."""

from __future__ import annotations

import contextlib
import io
import math
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-12


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicates. Floats use a tolerance; NaN never matches."""
    actual_rows = _sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _values_equal(a, b)
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {mismatches[:2]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ: {mismatches[:2]}"


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextlib.contextmanager
def assert_only_buckets_accessed(
    folder: Path, buckets: Sequence[int]
) -> Iterator[None]:
    """Assert that the enclosed block neither reads nor writes data files outside `buckets`."""

    def list_other_files() -> set[Path]:
        allowed_dirs = {f"bucket_number={bucket}" for bucket in buckets}
        return {
            path
            for path in folder.rglob("part-*")
            if path.parent.name not in allowed_dirs
        }

    contents = {path: path.read_bytes() for path in list_other_files()}
    assert len(contents) > 5
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    assert not [
        path for path in list_other_files() - set(contents) if "=" in path.parent.name
    ]
    for path, content in contents.items():
        path.write_bytes(content)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's columns and rows match the result of running `sql` in DuckDB."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    assert df.columns == list(expected.columns)
    assert_rows_equal(df, expected.fetchall())


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(
            a, b, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return a == b


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float columns first, so rounding errors cannot change which rows are paired."""
    rows = [tuple(row) for row in rows]
    is_float_col = [
        any(isinstance(value, float) for value in values) for values in zip(*rows)
    ]
    column_order = sorted(range(len(is_float_col)), key=is_float_col.__getitem__)
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in column_order])


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return 1, float(f"{value:.9g}")
    return (1, value) if isinstance(value, int) else (0, repr(value))
