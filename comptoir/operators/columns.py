"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, using a single-element explode as an optimiser barrier.

    Spark otherwise inlines the column's expression, and those it depends on, into every downstream
    filter and join key.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))
