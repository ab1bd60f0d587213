"""Helpers for building test tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from roadpulse.sources.schemas import SCHEMAS


def write_table(data_dir, name, records):
    """Write a raw table from dicts, filling missing columns with nulls."""
    table = pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[name]))
    pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result, data_dir, query):
    """Assert that schema and rows match a DuckDB query, in any row order, with float tolerance."""
    assert_tables_equal(result.toArrow(), run_sql(data_dir, query))


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables match, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in sort_fields]
    for actual_row, expected_row in zip(
        actual.sort_by(order).to_pylist(), expected.sort_by(order).to_pylist()
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def values(df, column, order_by="row_id"):
    """Collect a column into a list, sorted by `order_by`."""
    return [row[column] for row in df.orderBy(order_by).collect()]


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    """Set Spark config values within a `with` block and unset them on exit."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected
