"""Helpers for comparing Spark results with DuckDB and plain Python values."""

from collections.abc import Iterator
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from comptoir.jobs import Job, get_reference_sql
from comptoir.sources.tables import SCHEMAS


def connect(data_dir: str, **results: DataFrame) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table and each given DataFrame."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    for name, df in results.items():
        connection.register(name, df.toArrow())
    return connection


def _sorted(rows: list[tuple]) -> list[tuple]:
    def non_float_sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(rows, key=lambda row: repr(non_float_sort_key(row)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats match to nine digits."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        _sorted(list(zip(*(column.to_pylist() for column in table.columns))))
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    result: DataFrame, job: Job, data_dir: str, ignore_other_columns: bool = False
) -> None:
    """Assert that a result matches the job's reference SQL run on the same tables."""
    expected = connect(data_dir).sql(get_reference_sql(job)).to_arrow_table()
    columns = expected.column_names if ignore_other_columns else result.columns
    assert_same_table(result.select(columns).toArrow(), expected)


def rows_of(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only ``columns``."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def get_physical_plan(rows: DataFrame) -> str:
    """Return the full, formatted physical plan."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
