"""Union, count and reconcile tables with compatible schemas."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_tagged(tag_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Apply :func:`union_all`, prepending a ``tag_column`` with each row's source table name."""
    return union_all(
        df.select(F.lit(name).alias(tag_column), "*") for name, df in tables.items()
    )


def count_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the ``row_count`` per ``table_name`` in one pass, including empty tables."""
    tagged = union_tagged("origin", {name: df.select() for name, df in tables.items()})
    counts = tagged.agg(
        *(F.count_if(F.col("origin") == name).alias(name) for name in tables)
    )
    return counts.unpivot([], list(tables), "table_name", "row_count")


def reconcile(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between two tables, using null-safe equality.

    ``side`` is ``missing`` where ``actual`` has too few and ``extra`` where it has too many. One
    aggregation counts both tables, whereas ``exceptAll`` in both directions would need two.
    """
    tagged = union_tagged("_origin", {"expected": expected, "actual": actual})
    counts = tagged.groupBy(*expected.columns).agg(
        F.count_if(F.col("_origin") == "expected").alias("expected_copies"),
        F.count_if(F.col("_origin") == "actual").alias("actual_copies"),
    )
    count_diff = F.col("expected_copies") - F.col("actual_copies")
    return counts.where(count_diff != 0).select(
        *expected.columns,
        F.when(count_diff > 0, "missing").otherwise("extra").alias("side"),
        "expected_copies",
        "actual_copies",
    )
