"""Helpers for comparing DataFrames with DuckDB results over the same Parquet tables."""

import math
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from reelmill.queries import load_sql
from reelmill.session import BUCKET_BYTES, MAX_BROADCAST_BYTES

# Force large-data code paths on small tables: no broadcasts, salted keys, buckets, many tasks.
LARGE_DATA_SETTINGS = {
    MAX_BROADCAST_BYTES: 0,
    BUCKET_BYTES: 800,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_sample_folder(name):
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(sql, folder):
    """Run a DuckDB query with each Parquet table in the folder registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, query_name, folder):
    """Assert that the DataFrame's columns, types and rows match the named query's result."""
    assert_matches_statement(df, load_sql(query_name), folder)


def assert_matches_statement(df, sql, folder):
    """Assert that the DataFrame's columns, types and rows match a SQL statement's result."""
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"


def collect_rows(df, *columns):
    """Collect rows as tuples in DataFrame order, optionally selecting only the given columns."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_values(df, column):
    """Collect one column's values in DataFrame order."""
    return [value for (value,) in collect_rows(df, column)]


def make_session(spark, settings):
    """Create a separate Spark session with the given settings."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


@contextmanager
def session_settings(spark, settings):
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_checks_concurrently(request, check):
    """Submit ``check`` with the parameters of each selected test that uses the calling fixture.

    Yields a mapping from test to future. Checks run concurrently because a query on small
    tables uses only about one core.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {test: pool.submit(check, **test.callspec.params) for test in tests}
        pool.shutdown(cancel_futures=True)


def _get_column_types(table: pa.Table):
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _to_tuples(table: pa.Table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-13)
    return got == wanted
